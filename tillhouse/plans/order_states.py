"""Derive the current state of each order from late, duplicate and out-of-order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.ranking import first_per_key, desc_integer, latest, rank_by

UPDATE_RANK = rank_by(latest("exported_at"), desc_integer("update_id"))

IS_LATE = "order_delivered_customer_date > order_estimated_delivery_date"
IS_OVERDUE = "order_delivered_customer_date IS NULL AND exported_at > order_estimated_delivery_date"


def get_latest_states(updates: DataFrame) -> DataFrame:
    """Return the full row of each order's most recently exported update, with `is_late` and `update_count`."""
    valid_updates = updates.filter("order_id IS NOT NULL")
    states = first_per_key(
        valid_updates, ["order_id"], UPDATE_RANK, {"update_count": "count(1)"}
    )
    return states.selectExpr("*", f"{IS_LATE} AS is_late")
