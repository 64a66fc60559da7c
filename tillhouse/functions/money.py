"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

# Maximum absolute difference for two amounts to be considered equal.
TOLERANCE = Decimal("0.01")


def money_sum_sql(amount: str, alias: str) -> str:
    """Return an aliased SQL aggregate for the exact sum of an amount, defaulting to 0 when there are no values."""
    return f"CAST(coalesce(sum({amount}), 0) AS decimal(38,2)) AS {alias}"
