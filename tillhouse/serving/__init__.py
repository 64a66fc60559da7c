"""Read-only serving layer for dashboards, analysts and assistants: named views, ad-hoc SQL and golden queries."""
