"""Serving layer queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from tillhouse.jobs.full_load import RELOAD_TIME, reload_tables, run_trial_load
from tillhouse.operators.frames import union_all
from tillhouse.plans.star import RawStar, StoredStar
from tillhouse.plans.tables import DIM_PRODUCT, DIM_REVIEW
from tillhouse.serving import adhoc, suite
from tillhouse.session import create_isolated_session
from tillhouse.sources.exports import Exports, unpack_export
from tillhouse.sources.store import Warehouse

_STAGES_THROUGH_VIEWS = ["dimensions", "fact", "notes", "views"]

WORST_DELAYS_SQL = """
SELECT order_id, order_item_id, seller_id, seller_state, delay_days, total_item_value, review_score
FROM fact_order_items
JOIN dim_seller USING (seller_id)
LEFT JOIN dim_review USING (order_id)
WHERE is_late AND order_status IN ('delivered', 'shipped') AND total_item_value IS NOT NULL
ORDER BY delay_days DESC, order_id, order_item_id
"""


def adhoc_select(
    spark: SparkSession, data_dir: str, statement: str = WORST_DELAYS_SQL
) -> DataFrame:
    """Run a read-only SQL query with a default limit of 100 rows. The default query lists the most delayed order lines."""
    return adhoc.select(spark, statement, RawStar(Exports(spark, data_dir)))


def run_golden_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, and run the nine built-in golden queries against its published views."""
    return suite.run_suite(
        run_trial_load(Exports(spark, data_dir), ["dimensions", "fact", "notes"]),
        suite.read_suite(),
    )
