"""Analytics queries that run directly on a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import comments, delivery, forecasts, sales, themes
from tillhouse.plans.star import RawStar
from tillhouse.sources.exports import Exports
from tillhouse.sources.store import scratch_warehouse

# Models train on data before this timestamp and score data from then on.
DEFAULT_CUTOFF = datetime(2023, 1, 1)


def _build_raw_star(spark: SparkSession, data_dir: str) -> RawStar:
    return RawStar(Exports(spark, data_dir))


def delivery_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery performance by order status, category and state, with all subtotals."""
    return delivery.drilldown(_build_raw_star(spark, data_dir))


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, delivery time, late rate and freight ratio per (seller state, customer state) pair."""
    return delivery.lanes(_build_raw_star(spark, data_dir))


def lateness_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly approval, handling and transit times, and attribute late lines to sellers or carriers."""
    return delivery.lateness_by_stage(_build_raw_star(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 delivery days per customer state."""
    return delivery.percentiles_by_state(_build_raw_star(spark, data_dir))


def delivery_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate eight delivery hubs by clustering customer locations."""
    return delivery.hubs(_build_raw_star(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's billed total against its payments."""
    exports = Exports(spark, data_dir)
    lines = RawStar(exports).lines("total_item_value")
    return sales.reconcile_payments(
        exports["raw_orders"], lines, exports["raw_order_payments"]
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repeat purchases by buyer cohort (month of first order)."""
    return sales.buyer_cohorts(_build_raw_star(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per category and month, and use them to estimate distinct orders and buyers at every level."""
    with scratch_warehouse(spark).transaction() as txn:
        txn.write(
            sales.ORDER_SKETCHES, sales.order_sketches(_build_raw_star(spark, data_dir))
        )
        return sales.estimate_distinct_counts(txn.read(sales.ORDER_SKETCHES))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products that are repeatedly bought together."""
    return sales.product_bundles(_build_raw_star(spark, data_dir))


def predict_late_delivery(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each new order misses its estimated delivery date."""
    return forecasts.forecast_lateness(_build_raw_star(spark, data_dir), cutoff)


def predict_delivery_days(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the delivery time in days for each new order."""
    return forecasts.forecast_delivery_days(_build_raw_star(spark, data_dir), cutoff)


def predict_low_review(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a low review score for each new review comment."""
    return comments.score_low_review_probability(
        _build_raw_star(spark, data_dir).table("dim_review"), cutoff
    )


def review_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring themes from low-score reviews and compute their weight per category."""
    return themes.complaint_themes(_build_raw_star(spark, data_dir))
