"""Structured Streaming jobs that incrementally update warehouse tables.

Late data must never be dropped, so the jobs use no watermarks. State is kept in warehouse tables rather than in a
state store, which would grow without bound. Every job produces the same tables regardless of micro-batch boundaries
or arrival order.
"""
