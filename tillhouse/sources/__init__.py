"""Readers for exports and feeds, and writers for tables and results."""
