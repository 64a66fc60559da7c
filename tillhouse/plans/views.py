"""The eleven analytical views used by dashboards. No view filters on order status, so cancelled orders are included."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans import notes
from tillhouse.plans.metrics import (
    MEASURES,
    finalize_measures,
    get_input_columns,
    line_aggregates,
    summarize,
    rollup_aggregates,
)
from tillhouse.plans.star import Star
from tillhouse.plans.tables import DIM_NOTES

REVENUE_MEASURES = ("total_revenue", "product_revenue", "freight_revenue")
VOLUME_MEASURES = ("total_orders", "total_order_items")
MONTH_ATTRIBUTES = ("year", "month", "month_name", "month_start_date")
CATEGORY_ATTRIBUTES = ("product_category_name_english", "product_category_name")
SELLER_ATTRIBUTES = ("seller_id", "seller_city", "seller_state")
LOCATION_ATTRIBUTES = ("customer_state", "customer_city")
LOCATION = (*LOCATION_ATTRIBUTES, "customer_zip_code_prefix", "latitude", "longitude")
PAYMENT_ATTRIBUTES = (
    "primary_payment_type",
    "payment_type_count",
    "max_payment_installments",
    "has_credit_card",
    "has_boleto",
    "has_voucher",
    "has_debit_card",
)

_SALES_MEASURES = (*VOLUME_MEASURES, *REVENUE_MEASURES, "average_order_value")
PERFORMANCE_MEASURES = (
    *_SALES_MEASURES,
    "average_review_score",
    "average_delivery_days",
    "late_delivery_rate",
    "freight_ratio",
)
_OVERVIEW_MEASURES = (
    *REVENUE_MEASURES,
    *VOLUME_MEASURES,
    "average_order_value",
    "late_delivery_rate",
    "average_review_score",
    "average_delivery_days",
    "freight_ratio",
)
_INTELLIGENCE_MEASURES = (
    *REVENUE_MEASURES,
    "total_orders",
    "average_order_value",
    "average_review_score",
    "late_delivery_rate",
)
NOTE_CONTENT_COLUMNS = (
    *notes.TEXT_FIELDS,
    "source_titles",
    "source_urls",
    "intelligence_date",
    "search_query",
)
CATEGORY_INTELLIGENCE_COLUMNS = (
    CATEGORY_ATTRIBUTES[0],
    *_INTELLIGENCE_MEASURES,
    "freight_ratio",
)
STATE_INTELLIGENCE_COLUMNS = (
    "customer_state",
    *_INTELLIGENCE_MEASURES,
    "average_delivery_days",
)
DELIVERY_NOTE_COLUMNS = (
    "entity_type",
    "entity_value",
    "internal_metric_context",
    *NOTE_CONTENT_COLUMNS,
)

_LATE_DELIVERY_MEASURES = ("late_delivery_count", "late_delivery_rate")
_DURATION_MEASURES = (
    "average_delivery_days",
    "average_estimated_delivery_days",
    "average_delay_days",
)
_SERVICE_MEASURES = (
    "average_delivery_days",
    "average_delay_days",
    "late_delivery_rate",
    "average_review_response_days",
)
_LOCATION_AVERAGED_MEASURES = (
    "average_review_score",
    "average_delivery_days",
    "late_delivery_rate",
)

# SQL aggregate expressions that roll location metrics up to state level.
STATE_AGGREGATES = [
    f"{f'avg({name})' if name in _LOCATION_AVERAGED_MEASURES else MEASURES[name].value('sum({})'.format)} AS {name}"
    for name in PERFORMANCE_MEASURES
]


class Grouping(NamedTuple):
    """The measures and group-by columns of an aggregation over order lines."""

    measures: tuple[str, ...]
    by: tuple[str, ...] = ()


# Views defined by a single aggregation.
GROUPINGS = {
    "vw_sales_overview": Grouping(_OVERVIEW_MEASURES),
    "vw_monthly_revenue": Grouping(_OVERVIEW_MEASURES, MONTH_ATTRIBUTES),
    "vw_product_category_performance": Grouping(
        PERFORMANCE_MEASURES, CATEGORY_ATTRIBUTES
    ),
    "vw_delivery_performance": Grouping(
        (
            *VOLUME_MEASURES,
            *_LATE_DELIVERY_MEASURES,
            *_DURATION_MEASURES,
            "total_revenue",
        ),
        (*MONTH_ATTRIBUTES, "order_status"),
    ),
    "vw_customer_satisfaction": Grouping(
        (*_SALES_MEASURES, *_SERVICE_MEASURES), ("review_score",)
    ),
    "vw_payment_analysis": Grouping(
        (*_SALES_MEASURES, "average_review_score", "late_delivery_rate"),
        PAYMENT_ATTRIBUTES,
    ),
}


def sales_overview(star: Star) -> DataFrame:
    """Return a single row of overall sales, delivery and satisfaction metrics."""
    return summarize(star, *GROUPINGS["vw_sales_overview"])


def monthly_revenue(star: Star) -> DataFrame:
    """Aggregate the overview metrics by purchase month. Months without sales are omitted."""
    return summarize(star, *GROUPINGS["vw_monthly_revenue"])


def product_category_performance(star: Star) -> DataFrame:
    """Aggregate metrics by category. Each untranslated category gets a separate 'unknown' row."""
    return summarize(star, *GROUPINGS["vw_product_category_performance"])


def seller_performance(star: Star) -> DataFrame:
    """Aggregate metrics by seller. A multi-seller order is counted once for each seller."""
    metrics_df = summarize(star, PERFORMANCE_MEASURES, ["seller_id"])
    return metrics_df.join(star.parties("seller"), "seller_id").select(
        *SELLER_ATTRIBUTES, *PERFORMANCE_MEASURES
    )


def delivery_performance(star: Star) -> DataFrame:
    """Aggregate late deliveries, delivery time and delay by purchase month and order status."""
    return summarize(star, *GROUPINGS["vw_delivery_performance"])


def customer_satisfaction(star: Star) -> DataFrame:
    """Aggregate metrics by review score. Unreviewed orders and null scores form one group."""
    return summarize(star, *GROUPINGS["vw_customer_satisfaction"])


def payment_analysis(star: Star) -> DataFrame:
    """Aggregate metrics by payment attributes. Revenue is the order line value, not the amount paid."""
    return summarize(star, *GROUPINGS["vw_payment_analysis"])


def geographic_revenue(star: Star) -> DataFrame:
    """Aggregate metrics by customer location.

    Customers with no geolocation match share one row per city, with a null zip code and coordinates.
    Order lines are pre-aggregated by address, so the geolocation lookup runs once per address instead of once per line.
    """
    address_columns = dict.fromkeys([*LOCATION_ATTRIBUTES, *star.place_key("customer")])
    addresses_df = (
        star.lines(*address_columns, *get_input_columns(PERFORMANCE_MEASURES))
        .groupBy(*address_columns)
        .agg(*line_aggregates(PERFORMANCE_MEASURES))
    )
    geo_columns = {
        "place_zip": "zip_code_prefix",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    locations_df = (
        star.with_place(addresses_df, "customer", geo_columns)
        .groupBy(*LOCATION_ATTRIBUTES, *geo_columns)
        .agg(*rollup_aggregates(PERFORMANCE_MEASURES))
    )
    return finalize_measures(
        locations_df, PERFORMANCE_MEASURES, (*LOCATION_ATTRIBUTES, *geo_columns)
    ).toDF(*LOCATION, *PERFORMANCE_MEASURES)


def roll_up_to_states(locations_df: DataFrame) -> DataFrame:
    """Roll location metrics up to state level.

    Review score, late delivery rate and delivery time are averaged across locations, not weighted by line count.
    """
    return locations_df.groupBy("customer_state").agg(*map(expr, STATE_AGGREGATES))


def join_notes(
    star: Star, metrics_df: DataFrame, join_key: str, track: str, entity_type: str
) -> DataFrame:
    """Join `metrics_df` to the notes whose entity value matches `join_key`, returning one row per matching pair."""
    notes_df = notes.filter_notes(star.table(DIM_NOTES.name), track, entity_type)
    return skew_aware_join(
        notes_df.selectExpr(f"entity_value AS {join_key}", *NOTE_CONTENT_COLUMNS),
        metrics_df,
        [join_key],
    )


def join_category_notes(star: Star) -> DataFrame:
    """Join category metrics to market notes, keeping both the English and the original category name."""
    categories_df = product_category_performance(star)
    return join_notes(
        star,
        categories_df,
        CATEGORY_ATTRIBUTES[0],
        notes.CATEGORY_TRACK,
        notes.CATEGORY_ENTITY,
    )


def product_category_intelligence(star: Star) -> DataFrame:
    """Return category metrics joined to market notes. A category's metrics repeat for each of its notes."""
    return join_category_notes(star).select(
        *CATEGORY_INTELLIGENCE_COLUMNS, *NOTE_CONTENT_COLUMNS
    )


def geographic_intelligence(star: Star) -> DataFrame:
    """Return state metrics joined to logistics notes."""
    states_df = roll_up_to_states(geographic_revenue(star))
    joined_df = join_notes(
        star, states_df, "customer_state", notes.LOGISTICS_TRACK, notes.STATE_ENTITY
    )
    return joined_df.select(*STATE_INTELLIGENCE_COLUMNS, *NOTE_CONTENT_COLUMNS)


def delivery_intelligence(star: Star) -> DataFrame:
    """Return the delivery and customer experience notes, including those for entities without sales."""
    delivery_notes_df = star.table(DIM_NOTES.name).filter(
        f"intelligence_track = '{notes.DELIVERY_TRACK}'"
    )
    return delivery_notes_df.select(*DELIVERY_NOTE_COLUMNS)


SALES_VIEWS: dict[str, Callable[[Star], DataFrame]] = {
    "vw_sales_overview": sales_overview,
    "vw_monthly_revenue": monthly_revenue,
    "vw_product_category_performance": product_category_performance,
    "vw_seller_performance": seller_performance,
    "vw_delivery_performance": delivery_performance,
    "vw_customer_satisfaction": customer_satisfaction,
    "vw_payment_analysis": payment_analysis,
    "vw_geographic_revenue": geographic_revenue,
}
VIEWS = SALES_VIEWS | {
    "vw_product_category_intelligence": product_category_intelligence,
    "vw_geographic_intelligence": geographic_intelligence,
    "vw_delivery_intelligence": delivery_intelligence,
}
