"""Data quality checks on the raw exports: row counts, nulls, duplicate keys, orphan keys and spelling variants."""

from __future__ import annotations

from collections.abc import Callable
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tillhouse.functions.text import normalize_code, fold
from tillhouse.operators import profiling
from tillhouse.operators.frames import json_object, create_small_dataframe, union_all
from tillhouse.operators.joins import require_unique
from tillhouse.sources.exports import Exports
from tillhouse.sources.landed_csv import DATASETS
from tillhouse.sources.schemas import (
    DOUBLE,
    LINE_NO,
    ORDER_TIMESTAMPS,
    RAW_SCHEMAS,
    TIME,
)

# Maps each check name to a table and the columns that should uniquely identify its rows.
BUSINESS_KEYS = {
    "orders": ("raw_orders", ["order_id"]),
    "order_items": ("raw_order_items", ["order_id", "order_item_id"]),
    "payments": ("raw_order_payments", ["order_id", "payment_sequential"]),
    "reviews": ("raw_order_reviews", ["review_id"]),
    "reviews_per_order": ("raw_order_reviews", ["order_id"]),
    "customers": ("raw_customers", ["customer_id"]),
    "sellers": ("raw_sellers", ["seller_id"]),
    "products": ("raw_products", ["product_id"]),
    "geolocation_rows": ("raw_geolocation", RAW_SCHEMAS["raw_geolocation"].names),
    "geolocation_places": (
        "raw_geolocation",
        ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"],
    ),
}

# Maps each foreign key column to the parent column it references.
RELATIONSHIPS = {
    "raw_orders.customer_id": "raw_customers.customer_id",
    "raw_order_items.order_id": "raw_orders.order_id",
    "raw_order_items.product_id": "raw_products.product_id",
    "raw_order_items.seller_id": "raw_sellers.seller_id",
    "raw_order_payments.order_id": "raw_orders.order_id",
    "raw_order_reviews.order_id": "raw_orders.order_id",
    "raw_customers.customer_zip_code_prefix": "raw_geolocation.geolocation_zip_code_prefix",
    "raw_sellers.seller_zip_code_prefix": "raw_geolocation.geolocation_zip_code_prefix",
    "raw_products.product_category_name": "raw_category_translation.product_category_name",
}

# Lookup joins used by loads, as (left table, right table, join key).
LOOKUPS = (
    ("raw_order_items", "raw_orders", "order_id"),
    ("raw_order_items", "order_updates", "order_id"),
    ("raw_order_items", "raw_products", "product_id"),
    ("raw_order_items", "raw_sellers", "seller_id"),
    ("raw_orders", "raw_customers", "customer_id"),
)


def table_profiles(exports: Exports) -> DataFrame:
    """Return row, duplicate row and missing value counts for each raw table and column."""
    return _profile_each_table(exports, profiling.column_profile)


def column_cardinalities(exports: Exports) -> DataFrame:
    """Return the approximate distinct count of each column in each raw table."""
    return _profile_each_table(exports, profiling.distinct_estimates)


def sample_rows(exports: Exports, count: int = 5) -> DataFrame:
    """Return up to `count` rows from each raw table, as JSON."""
    return _profile_each_table(
        exports,
        lambda df: df.limit(count).selectExpr(f"{json_object('*')} AS sample_row"),
    )


def duplicate_keys(exports: Exports) -> DataFrame:
    """Count duplicate rows for each business key, with up to ten offending rows as examples."""
    return profiling.profile_duplicate_keys(
        {
            name: exports[table].select(*key)
            for name, (table, key) in BUSINESS_KEYS.items()
        }
    )


def orphan_keys(exports: Exports) -> DataFrame:
    """Count the distinct orphan keys in each relationship, with the five smallest as examples."""

    def select_key(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return exports[table].select(column)

    key_pairs = {
        f"{child}.{parent}": (select_key(child), select_key(parent))
        for child, parent in RELATIONSHIPS.items()
    }
    return _split_check_name(
        profiling.profile_orphan_keys(key_pairs),
        "child_table",
        "child_column",
        "parent_table",
    )


def lookup_cardinalities(exports: Exports, *, strict: bool = False) -> DataFrame:
    """Report each lookup join's output row count and whether it is many-to-one. If `strict`, fail when it is not."""
    if strict:
        for _, right, key in LOOKUPS:
            require_unique(exports[right], [key], right)
    joins = {
        f"{left}.{right}": (exports[left].select(key), exports[right].select(key))
        for left, right, key in LOOKUPS
    }
    return _split_check_name(
        profiling.profile_join_fan_out(joins), "left_table", "right_table"
    )


def order_date_ranges(exports: Exports) -> DataFrame:
    """Return the minimum, maximum and null count of each order timestamp."""
    return profiling.time_ranges(exports["raw_orders"], ORDER_TIMESTAMPS)


def order_date_quality(exports: Exports) -> DataFrame:
    """Count orders with out-of-sequence timestamps, and compute the percentage of delivered orders that were late."""
    purchase_col, approved_col, _, delivered_col, estimated_col = ORDER_TIMESTAMPS
    counts_df = exports["raw_orders"].selectExpr(
        f"count_if({approved_col} < {purchase_col}) AS approved_before_purchase",
        f"count_if({delivered_col} < {purchase_col}) AS delivered_before_purchase",
        f"count_if({estimated_col} < {purchase_col}) AS estimated_before_purchase",
        f"count({delivered_col}) AS delivered_orders",
        f"count_if({delivered_col} > {estimated_col}) AS late_orders",
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(100D * late_orders, delivered_orders), 0) AS late_percent",
    )


def distributions(exports: Exports) -> DataFrame:
    """Return value counts for order status and payment type, without normalizing the values."""
    table_by_column = {
        "order_status": "raw_orders",
        "payment_type": "raw_order_payments",
    }
    return union_all(
        profiling.value_counts(exports[table], column)
        for column, table in table_by_column.items()
    )


def place_spellings(exports: Exports) -> DataFrame:
    """Return each raw city and state spelling with its normalized form and row count."""
    prefixes = {
        "raw_customers": "customer",
        "raw_sellers": "seller",
        "raw_geolocation": "geolocation",
    }
    locations_df = union_all(
        exports[table].selectExpr(
            f"{prefix}_city AS raw_city", f"{prefix}_state AS raw_state"
        )
        for table, prefix in prefixes.items()
    )
    spellings_df = locations_df.groupBy("raw_city", "raw_state").agg(
        F.expr("count(1) AS row_count")
    )
    return spellings_df.select(
        "raw_city",
        "raw_state",
        fold("raw_city").alias("city"),
        normalize_code("raw_state").alias("state"),
        "row_count",
    )


def _profile_each_table(
    exports: Exports, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(exports[table].drop(LINE_NO)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in RAW_SCHEMAS
    )


def _split_check_name(df: DataFrame, *columns: str) -> DataFrame:
    """Replace the dot-separated `check_name` with one column per part."""
    split_exprs = (
        f"split_part(check_name, '.', {position}) AS {column}"
        for position, column in enumerate(columns, 1)
    )
    return df.selectExpr(*split_exprs, "* EXCEPT (check_name)")


def unreadable_values(exports: Exports) -> DataFrame:
    """Count, per affected column, the CSV values that failed type conversion and became null."""
    parse_failures_df = union_all(
        exports.with_unreadable(table).selectExpr(
            f"'{table}' AS table_name", "explode(unreadable) AS column_name"
        )
        for table in RAW_SCHEMAS
    )
    return parse_failures_df.groupBy("table_name", "column_name").agg(
        F.expr("count(1) AS row_count")
    )


def value_report(exports: Exports) -> DataFrame:
    """Profile each dataset column: record, missing, unparseable and distinct counts, plus the sum or latest timestamp.

    Identical values are pre-aggregated before the shuffle, so all columns are profiled in one pass over each table.
    """

    def build_stack_args(field: StructField) -> str:
        number_expr = field.name if isinstance(field.dataType, NumericType) else "NULL"
        time_expr = field.name if field.dataType == TIME else "NULL"
        # Adding zero normalizes -0.0 to 0.0.
        value_expr = f"string({field.name}{' + 0' if field.dataType == DOUBLE else ''})"
        unreadable_expr = f"array_contains(unreadable, '{field.name}') IS TRUE"
        return f"'{field.name}', {value_expr}, double({number_expr}), CAST({time_expr} AS timestamp_ntz), {unreadable_expr}"

    def unpivot_dataset(dataset: str, fields: list[StructField]) -> DataFrame:
        stack_expr = f"stack({len(fields)}, {', '.join(map(build_stack_args, fields))}) AS (column_name, value, number, time, is_bad)"
        return exports.with_unreadable(f"raw_{dataset}").selectExpr(
            f"'{dataset}' AS dataset", stack_expr
        )

    values_df = union_all(starmap(unpivot_dataset, DATASETS.items()))
    zero_count_rows = [
        (dataset, field.name, 0)
        for dataset, fields in DATASETS.items()
        for field in fields
    ]
    zero_counts_df = create_small_dataframe(
        exports.spark,
        zero_count_rows,
        "dataset string, column_name string, count bigint",
    )
    aggregates = {
        "record_count": "sum(count)",
        "missing_count": "sum(IF(value IS NULL AND NOT is_bad, count, 0))",
        "unreadable_count": "sum(IF(is_bad, count, 0))",
        "distinct_count": "count(value)",
        "number_sum": "sum(number * count)",
        "latest": "max(time)",
    }
    grouped_counts = union_all(
        [values_df.groupBy(*values_df.columns).count(), zero_counts_df]
    ).groupBy("dataset", "column_name")
    return grouped_counts.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
