"""Backfill queries for the streaming jobs. Each takes a Spark session and the input directory, streams one table into a
scratch warehouse in several micro-batches, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.summaries import DAILY_REVENUE
from tillhouse.plans.fact import LINE_KEY
from tillhouse.plans.notes import NOTE_KEY
from tillhouse.plans.tables import AUDIT_COLUMNS, DIM_NOTES, DIM_REVIEW, FACT
from tillhouse.sources.exports import Exports
from tillhouse.sources.store import scratch_warehouse
from tillhouse.streaming.dimensions import NOTES_JOB, REVIEWS_JOB
from tillhouse.streaming.order_items import daily_revenue_job, fact_job
from tillhouse.streaming.order_updates import (
    ORDER_STATES,
    ORDER_STATES_JOB,
    OVERDUE_ALERTS,
    OVERDUE_ALERTS_JOB,
)
from tillhouse.streaming.runner import StreamJob, backfill


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order items and return the resulting fact table."""
    exports = Exports(spark, data_dir)
    return _backfill_and_read(exports, fact_job(exports), FACT.name).select(
        *LINE_KEY,
        "customer_id",
        "product_id",
        "seller_id",
        "order_purchase_timestamp",
        "product_revenue",
        "freight_value",
        "total_item_value",
        "delivery_days",
        "is_late",
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order items and return revenue and order counts by purchase date."""
    exports = Exports(spark, data_dir)
    return _backfill_and_read(
        exports, daily_revenue_job(exports), DAILY_REVENUE.name
    ).drop("touched")


def stream_order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order updates and return each order's latest state, handling late, duplicate and out-of-order updates."""
    return _backfill_and_read(
        Exports(spark, data_dir), ORDER_STATES_JOB, ORDER_STATES.name
    ).select(
        "order_id",
        "update_id",
        "exported_at",
        "order_status",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "is_late",
        "update_count",
    )


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order updates and return daily counts of orders reported as delivered late or overdue."""
    return _backfill_and_read(
        Exports(spark, data_dir), OVERDUE_ALERTS_JOB, OVERDUE_ALERTS.name
    ).drop(*AUDIT_COLUMNS)


def stream_canonical_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews and return the canonical review for each order."""
    return _backfill_and_read(
        Exports(spark, data_dir), REVIEWS_JOB, DIM_REVIEW.name
    ).select(
        "order_id",
        "review_id",
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
        "review_count",
    )


def stream_intelligence_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream intelligence feeds and return the latest market notes."""
    return _backfill_and_read(
        Exports(spark, data_dir), NOTES_JOB, DIM_NOTES.name
    ).select(
        *NOTE_KEY,
        "market_summary",
        "business_recommendation",
        "intelligence_date",
        "version_count",
    )


def _backfill_and_read(exports: Exports, job: StreamJob, table: str) -> DataFrame:
    warehouse = scratch_warehouse(exports.spark)
    backfill(warehouse, job, exports)
    return warehouse.read(table)
