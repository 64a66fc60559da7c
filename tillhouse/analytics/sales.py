"""Sales analytics: payment reconciliation, buyer cohorts, distinct counts and product bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.dates import month_start_sql
from tillhouse.functions.money import TOLERANCE, money_sum_sql
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.overlap import find_cooccurrence_links
from tillhouse.operators.profiling import distinct_sketch
from tillhouse.plans.star import Star

ORDER_SKETCHES = "order_sketches"

_PURCHASE_MONTH = f"{month_start_sql('order_purchase_timestamp')} AS month_start_date"
_SKETCH_KEY = ("product_category_name_english", "month_start_date")


def reconcile_payments(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each order's billed total against its payments. Aggregates a union to avoid join fan-out."""
    entries = [
        orders.selectExpr("order_id", "true AS is_order"),
        lines.selectExpr("order_id", "true AS is_line", "total_item_value"),
        payments.selectExpr("order_id", "true AS is_payment", "payment_value"),
    ]
    agg_exprs = [
        "count(is_order) > 0 AS is_known",
        "count(is_line) AS line_count",
        "count(is_payment) AS payment_count",
        money_sum_sql("total_item_value", "billed"),
        money_sum_sql("payment_value", "paid"),
    ]
    status = f"""CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN payment_count = 0 THEN 'no_payment'
        WHEN abs(paid - billed) <= {TOLERANCE} THEN 'balanced'
        WHEN paid > billed THEN 'overpaid'
        ELSE 'underpaid' END AS status"""
    order_totals = (
        union_all(entries)
        .groupBy("order_id")
        .agg(*map(expr, agg_exprs))
        .filter("is_known")
    )
    return order_totals.selectExpr(
        "order_id",
        "line_count",
        "billed",
        "paid",
        "paid - billed AS difference",
        status,
    )


def buyer_cohorts(star: Star) -> DataFrame:
    """Aggregate buyers, orders and revenue by cohort (month of first order) and months since the first order.

    Lines are pre-aggregated per buyer and month, so each window partition has at most one row per month.
    """
    buyer_months = (
        star.lines("customer_unique_id", "order_purchase_timestamp", "total_item_value")
        .filter("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id", expr(_PURCHASE_MONTH))
        .agg(
            expr("count(DISTINCT order_id) AS orders"),
            expr("sum(total_item_value) AS revenue"),
        )
        .withColumn(
            "cohort_month",
            F.min("month_start_date").over(Window.partitionBy("customer_unique_id")),
        )
    )
    cohort_totals = buyer_months.groupBy("cohort_month", "month_start_date").agg(
        expr("count(1) AS active_buyers"),
        expr("sum(orders) AS total_orders"),
        expr("sum(revenue) AS revenue"),
    )
    year_diff = "year(month_start_date) - year(cohort_month)"
    return cohort_totals.selectExpr(
        "cohort_month",
        f"12 * ({year_diff}) + month(month_start_date) - month(cohort_month) AS months_since",
        "active_buyers",
        "first(active_buyers) OVER (PARTITION BY cohort_month ORDER BY month_start_date) AS cohort_buyers",
        "total_orders",
        "CAST(revenue AS decimal(38,2)) AS total_revenue",
    )


def order_sketches(star: Star) -> DataFrame:
    """Compute line counts and mergeable HLL sketches of orders and buyers per category and month."""
    return (
        star.lines(_SKETCH_KEY[0], "customer_unique_id", "order_purchase_timestamp")
        .groupBy(_SKETCH_KEY[0], expr(_PURCHASE_MONTH))
        .agg(
            expr("count(1) AS total_order_items"),
            expr(f"{distinct_sketch('order_id')} AS order_sketch"),
            expr(f"{distinct_sketch('customer_unique_id')} AS buyer_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers over a cube of category and month. A null key marks a subtotal."""
    return sketches.cube(*_SKETCH_KEY).agg(
        expr("sum(total_order_items) AS total_order_items"),
        expr("hll_sketch_estimate(hll_union_agg(order_sketch)) AS approx_orders"),
        expr("hll_sketch_estimate(hll_union_agg(buyer_sketch)) AS approx_buyers"),
    )


def product_bundles(star: Star) -> DataFrame:
    """Group products into connected components. Two products share an edge if they co-occur in at least two orders."""
    links = find_cooccurrence_links(
        star.lines("product_id").selectExpr("order_id AS basket", "product_id AS item")
    )
    components = connected_components(links.edges).selectExpr(
        "node AS item", "component AS bundle_id"
    )
    bundle_sizes = components.groupBy("bundle_id").agg(expr("count(1) AS bundle_size"))
    products = lookup_join(
        components.join(links.counts, "item"), bundle_sizes, "bundle_id"
    )
    return products.selectExpr(
        "item AS product_id", "bundle_id", "bundle_size", "link_count"
    )
