"""Control totals computed from the raw exports. They include duplicate and orphan rows, so they differ from the views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.money import money_sum_sql
from tillhouse.operators.joins import lookup_join, skew_aware_join
from tillhouse.operators.ranking import sort_order
from tillhouse.plans.dimensions import UNKNOWN_CATEGORY
from tillhouse.sources.exports import Exports


def headline_figures(exports: Exports) -> DataFrame:
    """Return one row of summary metrics. Average order value excludes freight and includes orders without items."""
    order_count = exports["raw_orders"].selectExpr("count(DISTINCT order_id)").scalar()
    avg_review_score = (
        exports["raw_order_reviews"].selectExpr("avg(review_score)").scalar()
    )
    item_totals_df = exports["raw_order_items"].selectExpr(
        "count(1) AS total_order_items",
        "count(DISTINCT product_id) AS products_sold",
        "count(DISTINCT seller_id) AS sellers_active",
        money_sum_sql("price", "product_revenue"),
        money_sum_sql("freight_value", "freight_revenue"),
        money_sum_sql("price + freight_value", "total_revenue"),
    )
    return item_totals_df.withColumns(
        {"total_orders": order_count, "average_review_score": avg_review_score}
    ).selectExpr(
        "total_orders",
        *item_totals_df.columns,
        "coalesce(try_divide(double(product_revenue), total_orders), 0) AS average_order_value",
        "coalesce(try_divide(100 * double(freight_revenue), double(total_revenue)), 0) AS freight_percent",
        "average_review_score",
    )


def revenue_by_state(exports: Exports) -> DataFrame:
    """Return revenue by raw customer state, highest first. Each item is counted once per matching customer row."""
    order_revenue_df = _revenue_by(
        exports["raw_order_items"], "order_id", "price + freight_value"
    )
    joined_df = lookup_join(
        order_revenue_df,
        exports["raw_orders"].select("order_id", "customer_id"),
        "order_id",
    )
    customer_revenue_df = _revenue_by(joined_df, "customer_id", "total_revenue")
    state_revenue_df = _regroup_revenue(
        customer_revenue_df, exports["raw_customers"], "customer_id", "customer_state"
    )
    return state_revenue_df.orderBy(*sort_order(["total_revenue"], ["customer_state"]))


def revenue_by_category(exports: Exports, count: int = 20) -> DataFrame:
    """Return the top `count` English category names by revenue. Items without one are grouped as 'unknown'."""
    category_col = "product_category_name"
    english_col = "product_category_name_english"
    product_revenue_df = _revenue_by(
        exports["raw_order_items"], "product_id", "price + freight_value"
    )
    category_revenue_df = _regroup_revenue(
        product_revenue_df, exports["raw_products"], "product_id", category_col
    )
    translated_df = _regroup_revenue(
        category_revenue_df,
        exports["raw_category_translation"],
        category_col,
        english_col,
        UNKNOWN_CATEGORY,
    )
    return translated_df.orderBy(*sort_order(["total_revenue"], [english_col])).limit(
        count
    )


def _revenue_by(df: DataFrame, group_key: str, amount_expr: str) -> DataFrame:
    return df.groupBy(group_key).agg(expr(money_sum_sql(amount_expr, "total_revenue")))


def _regroup_revenue(
    revenue_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    attribute: str,
    default: str | None = None,
) -> DataFrame:
    """Re-aggregate revenue by a lookup attribute with left join semantics.

    Amounts are multiplied by the match count to avoid fanning out rows on duplicate lookup entries.
    """
    match_counts_df = lookup_df.groupBy(join_key, attribute).agg(
        expr("count(1) AS matches")
    )
    joined_df = skew_aware_join(revenue_df, match_counts_df, [join_key], "left")
    filled_df = joined_df if default is None else joined_df.fillna({attribute: default})
    return _revenue_by(filled_df, attribute, "total_revenue * coalesce(matches, 1)")
