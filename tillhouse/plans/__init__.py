"""Lazy query plans for the warehouse: dimensions, the fact table, market notes, metrics, views and business queries."""
