"""Compute the model's tables, views and business queries directly from a directory of input tables.

Each function builds only the tables that it needs and writes no output. To run the same query against a loaded
warehouse, pass a `StoredStar` to the underlying function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import metrics, notes, questions, research, views
from tillhouse.plans.star import RawStar
from tillhouse.session import checkpoint
from tillhouse.sources.exports import Exports


def _build_raw_star(spark: SparkSession, data_dir: str) -> RawStar:
    return RawStar(Exports(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date found in orders, items or reviews."""
    return _build_raw_star(spark, data_dir).table("dim_date")


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zip prefix, with its most frequent city and state and its centroid."""
    return _build_raw_star(spark, data_dir).table("dim_geolocation")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per customer, linked to its geolocation."""
    return _build_raw_star(spark, data_dir).table("dim_customer")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per seller, linked to its geolocation."""
    return _build_raw_star(spark, data_dir).table("dim_seller")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with its English category name and volume."""
    return _build_raw_star(spark, data_dir).table("dim_product")


def dim_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one payment summary per order."""
    return _build_raw_star(spark, data_dir).table("dim_payment_summary")


def dim_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical review per reviewed order."""
    return _build_raw_star(spark, data_dir).table("dim_review")


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and item number, with monetary and delivery measures. Fails on duplicate order IDs."""
    return _build_raw_star(spark, data_dir).table("fact_order_items")


def dim_external_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each market note."""
    return _build_raw_star(spark, data_dir).table("dim_external_intelligence")


def validate_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed item with the first validation rule that it fails, or 'valid'."""
    items = notes.validate_items(Exports(spark, data_dir)["intelligence_feeds"])
    return items.filter("item_no IS NOT NULL").select(
        "feed_id", "item_no", "verdict", "bad_fields"
    )


def note_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source titles and URLs of each market note."""
    return notes.explode_note_sources(dim_external_intelligence(spark, data_dir))


def note_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each category and state has sales, notes or both."""
    return research.note_coverage(_build_raw_star(spark, data_dir))


def vw_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall sales metrics for the executive dashboard."""
    return views.sales_overview(_build_raw_star(spark, data_dir))


def vw_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delivery and satisfaction metrics by purchase month."""
    return views.monthly_revenue(_build_raw_star(spark, data_dir))


def vw_product_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delivery and satisfaction metrics by product category."""
    return views.product_category_performance(_build_raw_star(spark, data_dir))


def vw_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delivery and satisfaction metrics by seller."""
    return views.seller_performance(_build_raw_star(spark, data_dir))


def vw_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late delivery, delivery time and delay metrics by purchase month and order status."""
    return views.delivery_performance(_build_raw_star(spark, data_dir))


def vw_customer_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delivery and response time metrics by review score."""
    return views.customer_satisfaction(_build_raw_star(spark, data_dir))


def vw_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, satisfaction and late delivery metrics by payment profile."""
    return views.payment_analysis(_build_raw_star(spark, data_dir))


def vw_geographic_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delivery and satisfaction metrics by customer location, with coordinates for maps."""
    return views.geographic_revenue(_build_raw_star(spark, data_dir))


def vw_product_category_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category performance joined with market notes."""
    return views.product_category_intelligence(_build_raw_star(spark, data_dir))


def vw_geographic_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state performance joined with logistics notes."""
    return views.geographic_intelligence(_build_raw_star(spark, data_dir))


def vw_delivery_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes on delivery and customer experience."""
    return views.delivery_intelligence(_build_raw_star(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine approved metrics."""
    return questions.executive_kpis(_build_raw_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value by purchase month."""
    return questions.monthly_trend(_build_raw_star(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return questions.top_categories(_build_raw_star(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return questions.top_sellers(_build_raw_star(spark, data_dir))


def worst_delivery_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten purchase months with the highest late delivery rate among delivered orders."""
    return questions.worst_delivery_months(_build_raw_star(spark, data_dir))


def by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and delivery metrics by review score."""
    return questions.by_review_score(_build_raw_star(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment profiles ranked by revenue."""
    return questions.payment_mix(_build_raw_star(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer states by revenue."""
    return questions.top_states(_build_raw_star(spark, data_dir))


def top_category_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five notes by category revenue."""
    return questions.top_category_notes(_build_raw_star(spark, data_dir))


def category_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late delivery, review and freight metrics for the top five categories by revenue."""
    return questions.category_risk_signals(_build_raw_star(spark, data_dir))


def target_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten target categories for market research."""
    return research.category_targets(vw_product_category_performance(spark, data_dir))


def target_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five target states for logistics research."""
    return research.state_targets(vw_geographic_revenue(spark, data_dir))


def target_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five high-revenue target categories for late delivery research."""
    return research.delivery_risk_targets(
        checkpoint(vw_product_category_performance(spark, data_dir))
    )


def target_search_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search query for each research target."""
    return research.search_strings(_build_raw_star(spark, data_dir))


def metrics_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all approved metrics for delivered orders, by customer state and primary payment type."""
    group_by = ["customer_state", "primary_payment_type"]
    is_delivered = "order_status = 'delivered'"
    return metrics.compute_metrics(
        _build_raw_star(spark, data_dir),
        list(metrics.APPROVED_METRICS),
        group_by,
        where=is_delivered,
    )


def metrics_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly metrics by purchase, approval, carrier handoff, delivery and estimated delivery date."""
    measures = [
        "total_revenue",
        *views.VOLUME_MEASURES,
        "average_order_value",
        "late_delivery_rate",
        "average_delivery_days",
    ]
    return metrics.summarize_by_date_role(
        _build_raw_star(spark, data_dir), measures, ["year", "quarter"]
    )
