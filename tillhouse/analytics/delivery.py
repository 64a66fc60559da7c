"""Delivery performance analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import elapsed_hours_sql, month_start_sql
from tillhouse.functions.geo import great_circle_km
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.kmeans import weighted_kmeans
from tillhouse.operators.ranking import sort_order
from tillhouse.plans.metrics import (
    finalize_measures,
    get_input_columns,
    line_aggregates,
    rollup_aggregates,
)
from tillhouse.plans.star import Star
from tillhouse.plans.views import VOLUME_MEASURES
from tillhouse.session import checkpoint
from tillhouse.sources.schemas import ORDER_TIMESTAMPS

ROUTE_COLUMNS = (
    "seller_latitude",
    "seller_longitude",
    "customer_latitude",
    "customer_longitude",
)

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def drilldown(star: Star) -> DataFrame:
    """Aggregate delivery performance over all eight grouping sets of order status, category and state.

    An order has one status and one state but may span categories, so lines are aggregated with and without the
    category, and the other subtotals are rolled up from those. A plain cube would expand every line eight times.
    """
    measures = (
        *VOLUME_MEASURES,
        "late_delivery_count",
        "late_delivery_rate",
        "average_delivery_days",
        "average_delay_days",
    )
    status, category, state = attributes = (
        "order_status",
        "product_category_name_english",
        "customer_state",
    )
    base_totals = (
        star.lines(*attributes, *get_input_columns(measures))
        .groupingSets([attributes, (status, state)], *attributes)
        .agg(
            F.expr(f"grouping({category}) = 0 AS by_category"),
            *line_aggregates(measures),
        )
    )
    grouping_sets = [
        ("by_category", category, *other_cols)
        for other_cols in ((status, state), (status,), (state,), ())
    ]
    subtotals = base_totals.groupingSets(grouping_sets, "by_category", *attributes).agg(
        F.expr(f"grouping({status}) = 0 AS by_status"),
        F.expr(f"grouping({state}) = 0 AS by_state"),
        *rollup_aggregates(measures),
    )
    return finalize_measures(
        subtotals, measures, ("by_status", "by_category", "by_state", *attributes)
    )


def lanes(star: Star) -> DataFrame:
    """Compute distance, delivery time, late rate and freight ratio per (seller state, customer state) pair."""
    lane_keys = ("seller_state", "customer_state")
    service_measures = (
        "total_revenue",
        "average_delivery_days",
        "late_delivery_rate",
        "freight_ratio",
    )
    distance_aggs = {
        "located_items": "count(distance_km)",
        "average_distance_km": "avg(distance_km)",
    }
    totals = (
        star.lines(*lane_keys, *ROUTE_COLUMNS, *get_input_columns(service_measures))
        .withColumn("distance_km", great_circle_km(*ROUTE_COLUMNS))
        .groupBy(*lane_keys)
        .agg(
            *line_aggregates((*VOLUME_MEASURES, *service_measures)),
            *(F.expr(f"{expr} AS {name}") for name, expr in distance_aggs.items()),
        )
    )
    return finalize_measures(
        totals, (*VOLUME_MEASURES, *service_measures), (*lane_keys, *distance_aggs)
    ).select(*lane_keys, *VOLUME_MEASURES, *distance_aggs, *service_measures)


def lateness_by_stage(star: Star) -> DataFrame:
    """Per purchase month, average each stage's hours and count late lines by whether the seller shipped on time."""
    purchased_at, approved_at, shipped_at, delivered_at, _ = ORDER_TIMESTAMPS
    missed_deadline = f"({shipped_at} > shipping_limit_date)"
    stages = {
        "approval": (purchased_at, approved_at),
        "handling": (approved_at, shipped_at),
        "transit": (shipped_at, delivered_at),
    }
    agg_exprs = [
        "count(1) AS total_order_items",
        f"count_if(is_late AND {missed_deadline}) AS late_from_seller",
        f"count_if(is_late AND NOT {missed_deadline}) AS late_in_transit",
        f"count_if(is_late AND {missed_deadline} IS NULL) AS late_unexplained",
        *(
            f"avg({elapsed_hours_sql(start, end)}) AS {stage}_hours"
            for stage, (start, end) in stages.items()
        ),
    ]
    return (
        star.lines(
            purchased_at,
            approved_at,
            shipped_at,
            delivered_at,
            "shipping_limit_date",
            "is_late",
        )
        .groupBy(F.expr(f"{month_start_sql(purchased_at)} AS month_start_date"))
        .agg(*map(F.expr, agg_exprs))
    )


def percentiles_by_state(star: Star) -> DataFrame:
    """Approximate p50, p90 and p99 delivery days per customer state, using mergeable sketches to avoid a sort."""
    quantiles = f"percentile_approx(delivery_days, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    return (
        star.lines("customer_state", "delivery_days")
        .filter("delivery_days IS NOT NULL")
        .groupBy("customer_state")
        .agg(F.expr("count(1) AS delivered_items"), F.expr(f"{quantiles} AS days"))
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def hubs(star: Star, count: int = 8, passes: int = 10) -> DataFrame:
    """Locate hubs with k-means over zip codes, weighted by customer count and seeded with the top-weighted zips."""
    demand = (
        star.table("dim_customer")
        .groupBy("geolocation_zip")
        .agg(F.expr("count(1) AS weight"))
    )
    locations = star.table("dim_geolocation").selectExpr(
        "zip_code_prefix AS geolocation_zip", "latitude AS x", "longitude AS y"
    )
    valid_locations = locations.filter(
        "abs(x) < double('infinity') AND abs(y) < double('infinity')"
    )
    points = checkpoint(valid_locations.join(demand, "geolocation_zip"))
    initial_centroids = (
        points.orderBy(*sort_order(["weight"], ["geolocation_zip"]))
        .limit(count)
        .select("x", "y")
        .collect()
    )
    hub_rows = [
        (hub_no, *cluster)
        for hub_no, cluster in enumerate(
            weighted_kmeans(points, initial_centroids, passes), 1
        )
    ]
    schema = "hub_no int, latitude double, longitude double, zip_count bigint, customer_count bigint"
    return create_small_dataframe(points.sparkSession, hub_rows, schema)
