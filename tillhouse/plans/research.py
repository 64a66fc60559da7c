"""Select target categories and states for market research, and report which already have notes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, format_string, lit, row_number

from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import filter_at_least_mean, sort_order
from tillhouse.plans import notes, views
from tillhouse.plans.questions import top_by_revenue
from tillhouse.plans.star import Star
from tillhouse.plans.tables import DIM_NOTES
from tillhouse.plans.views import CATEGORY_ATTRIBUTES
from tillhouse.session import checkpoint

# Search query template for each track; %s is replaced with the category or state.
SEARCH_TEMPLATES = {
    notes.CATEGORY_TRACK: "Brazil e-commerce trends %s marketplace Pix social commerce 2026",
    notes.LOGISTICS_TRACK: "Brazil e-commerce logistics delivery trends %s marketplace fulfillment 2026",
    notes.DELIVERY_TRACK: "Brazil e-commerce late delivery customer satisfaction %s best practices",
}

_RISK_MEASURES = ("late_delivery_rate", "total_revenue")


def category_targets(categories: DataFrame, count: int = 10) -> DataFrame:
    """Select the top categories by revenue from the category view, for market research."""
    return top_by_revenue(categories, count, *CATEGORY_ATTRIBUTES).drop(
        "total_order_items", "average_delivery_days"
    )


def state_targets(locations: DataFrame, count: int = 5) -> DataFrame:
    """Select the top states by revenue from the geographic revenue view, for logistics research."""
    return top_by_revenue(
        views.roll_up_to_states(locations.filter("customer_state IS NOT NULL")),
        count,
        "customer_state",
    )


def delivery_risk_targets(categories: DataFrame, count: int = 5) -> DataFrame:
    """Select the categories with the highest late delivery rate among those with at least average revenue.

    `categories` is read twice.
    """
    worst = (
        filter_at_least_mean(categories, "total_revenue")
        .orderBy(*sort_order(_RISK_MEASURES, CATEGORY_ATTRIBUTES))
        .limit(count)
    )
    return worst.drop("total_order_items", "product_revenue", "freight_revenue")


def search_strings(
    star: Star, templates: Mapping[str, str] = SEARCH_TEMPLATES
) -> DataFrame:
    """Build a deterministic search query for each target, numbered by rank within its track."""
    categories = checkpoint(views.product_category_performance(star))
    top_revenue = category_targets(categories)
    top_risk = delivery_risk_targets(categories)
    states = state_targets(views.geographic_revenue(star))

    def build_queries(
        track: str, targets: DataFrame, entity_column: str, order_by: list[Column]
    ) -> DataFrame:
        # The window is small: it covers only the few targets of a single track.
        return targets.withColumn("intelligence_track", lit(track)).select(
            "intelligence_track",
            row_number()
            .over(Window.partitionBy("intelligence_track").orderBy(*order_by))
            .alias("target_no"),
            col(entity_column).alias("entity_value"),
            format_string(templates[track], entity_column).alias("search_query"),
        )

    return union_all(
        [
            build_queries(
                notes.CATEGORY_TRACK,
                top_revenue,
                CATEGORY_ATTRIBUTES[0],
                sort_order(["total_revenue"], CATEGORY_ATTRIBUTES),
            ),
            build_queries(
                notes.LOGISTICS_TRACK,
                states,
                "customer_state",
                sort_order(["total_revenue"], ["customer_state"]),
            ),
            build_queries(
                notes.DELIVERY_TRACK,
                top_risk,
                CATEGORY_ATTRIBUTES[0],
                sort_order(_RISK_MEASURES, CATEGORY_ATTRIBUTES),
            ),
        ]
    )


def note_coverage(star: Star) -> DataFrame:
    """Label each category and state that has sales or notes as 'covered' (has both), 'no_note' or 'no_sales'."""
    entities = {
        notes.CATEGORY_ENTITY: (notes.CATEGORY_TRACK, CATEGORY_ATTRIBUTES[0]),
        notes.STATE_ENTITY: (notes.LOGISTICS_TRACK, "customer_state"),
    }
    stack_args = ", ".join(
        f"'{entity_type}', {column}" for entity_type, (_, column) in entities.items()
    )
    sales = star.lines(
        "total_item_value", *(column for _, column in entities.values())
    ).selectExpr(
        f"stack({len(entities)}, {stack_args}) AS (entity_type, entity_value)",
        "total_item_value",
        "false AS is_note",
    )
    track_entity_pairs = ", ".join(
        f"('{track}', '{entity_type}')" for entity_type, (track, _) in entities.items()
    )
    note_entities = (
        star.table(DIM_NOTES.name)
        .filter(f"(intelligence_track, entity_type) IN ({track_entity_pairs})")
        .selectExpr("entity_type", "entity_value", "true AS is_note")
    )
    totals = (
        union_all([sales.filter("entity_value IS NOT NULL"), note_entities])
        .groupBy("entity_type", "entity_value")
        .agg(
            expr("count_if(is_note) AS note_count"),
            expr("count_if(NOT is_note) AS total_order_items"),
            expr(
                "CAST(coalesce(sum(total_item_value), 0) AS decimal(38,2)) AS total_revenue"
            ),
        )
    )
    status = "CASE WHEN note_count = 0 THEN 'no_note' WHEN total_order_items = 0 THEN 'no_sales' ELSE 'covered' END"
    return totals.selectExpr("*", f"{status} AS status")
