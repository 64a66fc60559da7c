"""Standard business queries. Rankings break ties by name so that results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.ranking import sort_order
from tillhouse.plans import views
from tillhouse.plans.metrics import APPROVED_METRICS, summarize
from tillhouse.plans.star import Star
from tillhouse.plans.views import (
    CATEGORY_ATTRIBUTES,
    REVENUE_MEASURES,
    SELLER_ATTRIBUTES,
)

_ORDER_MEASURES = ("total_orders", "average_order_value")
_MONTH_ATTRIBUTES = ("month_start_date", "year", "month")


def top_by_revenue(df: DataFrame, count: int, *tiebreakers: str) -> DataFrame:
    """Return the top `count` rows by revenue. Spark keeps the top rows of each partition, avoiding a global sort."""
    return df.orderBy(*sort_order(["total_revenue"], tiebreakers)).limit(count)


def executive_kpis(star: Star) -> DataFrame:
    """Compute the nine approved metrics over all order lines."""
    return summarize(star, list(APPROVED_METRICS))


def monthly_trend(star: Star) -> DataFrame:
    """Return revenue, order count and average order value by purchase month, oldest first."""
    return summarize(
        star, ("total_revenue", *_ORDER_MEASURES), _MONTH_ATTRIBUTES
    ).orderBy("month_start_date")


def top_categories(star: Star, count: int = 10) -> DataFrame:
    """Return the top categories by revenue."""
    top = top_by_revenue(
        views.product_category_performance(star), count, *CATEGORY_ATTRIBUTES
    )
    return top.select(
        CATEGORY_ATTRIBUTES[0],
        *REVENUE_MEASURES,
        *_ORDER_MEASURES,
        "average_review_score",
    )


def top_sellers(star: Star, count: int = 10) -> DataFrame:
    """Return the top sellers by revenue, with their delivery and review metrics."""
    top = top_by_revenue(views.seller_performance(star), count, "seller_id")
    service_measures = (
        "late_delivery_rate",
        "average_delivery_days",
        "average_review_score",
    )
    return top.select(
        *SELLER_ATTRIBUTES, "total_revenue", *_ORDER_MEASURES, *service_measures
    )


def worst_delivery_months(star: Star, count: int = 10) -> DataFrame:
    """Return the purchase months with the highest late delivery rate among delivered orders."""
    delivered = views.delivery_performance(star).filter("order_status = 'delivered'")
    worst = delivered.orderBy(
        *sort_order(["late_delivery_rate", "total_orders"], ["month_start_date"])
    ).limit(count)
    delivery_measures = (
        "late_delivery_count",
        "late_delivery_rate",
        "average_delivery_days",
        "average_delay_days",
    )
    return worst.select(
        *_MONTH_ATTRIBUTES, "order_status", "total_orders", *delivery_measures
    )


def by_review_score(star: Star) -> DataFrame:
    """Return revenue and delivery metrics by review score, with unreviewed orders last."""
    service_measures = (
        "average_delivery_days",
        "average_delay_days",
        "late_delivery_rate",
        "average_review_response_days",
    )
    summary = summarize(
        star,
        ("total_orders", "total_revenue", "average_order_value", *service_measures),
        ["review_score"],
    )
    return summary.orderBy(*sort_order([], ["review_score"]))


def payment_mix(star: Star) -> DataFrame:
    """Rank payment profiles by revenue. Only each profile's primary payment type is shown, so types can repeat."""
    measures = ("average_order_value", "average_review_score", "late_delivery_rate")
    profiles = views.payment_analysis(star).select(
        "primary_payment_type", "total_orders", *REVENUE_MEASURES, *measures
    )
    return profiles.orderBy(*sort_order(["total_revenue"]))


def top_states(star: Star, count: int = 10) -> DataFrame:
    """Return the top customer states by revenue. Customers with a null state form a single group."""
    top = top_by_revenue(
        views.roll_up_to_states(views.geographic_revenue(star)), count, "customer_state"
    )
    service_measures = (
        "average_review_score",
        "late_delivery_rate",
        "average_delivery_days",
    )
    return top.select(
        "customer_state", *REVENUE_MEASURES, *_ORDER_MEASURES, *service_measures
    )


def top_category_notes(star: Star, count: int = 5) -> DataFrame:
    """Return the recommendations and risks for the top categories by revenue, one row per note."""
    top = top_by_revenue(
        views.join_category_notes(star), count, *CATEGORY_ATTRIBUTES, "search_query"
    )
    measures = (
        "total_revenue",
        "total_orders",
        "late_delivery_rate",
        "average_review_score",
    )
    return top.select(
        CATEGORY_ATTRIBUTES[0],
        *measures,
        "business_recommendation",
        "risk_or_challenge",
    )


def category_risk_signals(star: Star, count: int = 5) -> DataFrame:
    """Return late delivery, review and freight metrics for the top categories by revenue."""
    top = top_by_revenue(
        views.product_category_performance(star), count, *CATEGORY_ATTRIBUTES
    )
    risk_measures = ("late_delivery_rate", "average_review_score", "freight_ratio")
    return top.select(
        CATEGORY_ATTRIBUTES[0], "total_revenue", "total_orders", *risk_measures
    )
