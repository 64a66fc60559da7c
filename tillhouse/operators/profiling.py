"""Profiling statistics for any table. Rows are pre-aggregated by value before shuffling, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from tillhouse.operators.frames import (
    json_object,
    sql_literal,
    quoted,
    create_small_dataframe,
    union_all,
)
from tillhouse.session import checkpoint

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

_EXAMPLE_BUCKETS = 1024


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's null count (including NaNs), along with the table's size and duplicate row count.

    Non-nested columns are compared by a 128-bit hash to avoid shuffling full rows when detecting duplicates.
    """

    def nan_to_null(field: StructField) -> str:
        column = quoted(field.name)
        return (
            f"nanvl({column}, NULL)"
            if isinstance(field.dataType, DoubleType | FloatType)
            else column
        )

    fields = rows.schema.fields
    nested_columns = [quoted(column) for column, dtype in rows.dtypes if "<" in dtype]
    hash_inputs = [
        f"{column} IS NULL, {column}"
        for column in map(quoted, rows.columns)
        if column not in nested_columns
    ]
    hashes = [f"xxhash64({', '.join([seed, *hash_inputs])})" for seed in ("1", "2")]
    negated_distinct_count = (
        rows.selectExpr(*hashes, *nested_columns)
        .distinct()
        .selectExpr("-count(1) AS duplicate_rows")
    )
    counts = rows.selectExpr(
        "count(1) AS row_count",
        "count(1) AS duplicate_rows",
        *(
            f"count_if({nan_to_null(field)} IS NULL) AS nulls_{i}"
            for i, field in enumerate(fields)
        ),
    )
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    totals = union_all([counts, negated_distinct_count]).selectExpr(*sum_exprs)
    stack_args = ", ".join(
        f"{sql_literal(field.name)}, nulls_{i}" for i, field in enumerate(fields)
    )
    null_percent_expr = "try_divide(CAST(100 * null_count AS decimal(20,0)), CAST(row_count AS decimal(17,0)))"
    return totals.selectExpr(
        "*", f"stack({len(fields)}, {stack_args}) AS (column_name, null_count)"
    ).selectExpr(
        "column_name",
        "row_count",
        f"{len(fields)} AS column_count",
        "duplicate_rows",
        "null_count",
        f"CAST(bround({null_percent_expr}, 2) AS decimal(5,2)) AS null_percent",
    )


def distinct_sketch(column: str) -> str:
    """Return SQL for a mergeable HLL sketch of a column's non-null values, hashed first to support any type."""
    return (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
    )


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Compute non-null and approximate distinct counts per column in one scan, shuffling only sketches."""
    estimate_template = f"hll_sketch_estimate({distinct_sketch('{0}')})"
    return _aggregate_per_column(
        rows,
        rows.columns,
        non_null_count="count({0})",
        approx_distinct=estimate_template,
    )


def time_ranges(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum, maximum and null count of each timestamp column."""
    return _aggregate_per_column(
        rows,
        columns,
        earliest="min({0})",
        latest="max({0})",
        missing_count="count_if({0} IS NULL)",
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each value in a column, including null."""
    values = rows.selectExpr(
        f"{sql_literal(column)} AS column_name",
        f"string({quoted(column)}) AS raw_value",
    )
    return values.groupBy("column_name", "raw_value").agg(
        F.expr("count(1) AS row_count")
    )


def profile_duplicate_keys(
    checks: Mapping[str, DataFrame], examples: int = 10
) -> DataFrame:
    """Count total rows, surplus rows and duplicate keys per named DataFrame of key columns, with JSON examples.

    Nulls compare as equal. Each of a fixed number of hash buckets contributes one example, so the examples are
    deterministic and computed in the same pass as the counts.
    """

    def count_by_key(rows: DataFrame) -> DataFrame:
        key_counts = rows.groupBy(*rows.columns).agg(F.expr("count(1) AS copies"))
        return key_counts.selectExpr(
            "copies", f"IF(copies > 1, {json_object(*rows.columns)}, NULL) AS key"
        )

    buckets = (
        _union_checks(map(count_by_key, checks.values()))
        .groupBy("check_no", F.expr(f"pmod(hash(key), {_EXAMPLE_BUCKETS})"))
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies - 1) AS surplus_rows"),
            F.expr("count(key) AS repeated_keys"),
            F.expr(
                f"min(IF(copies > 1, array_repeat(key, int(least(copies, {examples}))), NULL)) AS example"
            ),
        )
    )
    count_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("row_count", "surplus_rows", "repeated_keys")
    }
    examples_expr = f"slice(sort_array(flatten(collect_list(example))), 1, {examples})"
    return _aggregate_per_check(
        buckets, checks, **count_exprs, offending_rows=examples_expr
    )


def profile_orphan_keys(
    checks: Mapping[str, tuple[DataFrame, DataFrame]], examples: int = 5
) -> DataFrame:
    """Count orphan keys and list the smallest for each named (child, parent) pair of single-column DataFrames."""

    def select_keys(rows: DataFrame, is_parent: bool) -> DataFrame:
        (field,) = rows.schema
        numeric_key, string_key = (
            (field.name, "NULL")
            if isinstance(field.dataType, IntegralType)
            else ("NULL", field.name)
        )
        return rows.selectExpr(
            f"bigint({numeric_key}) AS number",
            f"string({string_key}) AS text",
            f"{is_parent} AS is_parent",
        )

    orphan_keys = checkpoint(
        _union_checks(
            select_keys(child, False).union(select_keys(parent, True))
            for child, parent in checks.values()
        )
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("check_no", "number", "text")
        .agg(F.expr("bool_or(is_parent) AS has_parent"))
        .filter("NOT has_parent")
    )
    # Spark pushes the rank limit down to each task, so each sends only a few keys to the window.
    row_number = F.row_number().over(
        Window.partitionBy("check_no").orderBy("number", "text")
    )
    example_keys = orphan_keys.withColumn("place", row_number).filter(
        f"place <= {examples}"
    )
    parts = [
        orphan_keys.selectExpr("check_no", "true AS is_orphan"),
        example_keys.selectExpr(
            "check_no",
            "struct(place, coalesce(text, string(number)) AS key) AS example",
        ),
    ]
    return _aggregate_per_check(
        union_all(parts),
        checks,
        missing_keys="count(is_orphan)",
        examples="sort_array(collect_list(example)).key",
    )


def profile_join_fan_out(
    checks: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Compute left join cardinality for each named pair of single-column DataFrames, without running the join."""

    def select_keys(rows: DataFrame, is_left: bool) -> DataFrame:
        return rows.selectExpr(
            f"string({rows.columns[0]}) AS key", f"{is_left} AS is_left"
        )

    key_counts = (
        _union_checks(
            select_keys(left, True).union(select_keys(right, False))
            for left, right in checks.values()
        )
        .groupBy("check_no", "key")
        .agg(
            F.expr("count_if(is_left) AS on_left"),
            F.expr("count_if(NOT is_left AND key IS NOT NULL) AS on_right"),
        )
    )
    return _aggregate_per_check(
        key_counts,
        checks,
        repeated_keys="count_if(on_right > 1)",
        many_to_one="count_if(on_right > 1) = 0",
        left_rows="coalesce(sum(on_left), 0)",
        unmatched_rows="coalesce(sum(IF(on_right = 0, on_left, 0)), 0)",
        result_rows="coalesce(sum(on_left * greatest(on_right, 1)), 0)",
    )


def _aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Apply SQL aggregate templates to each column in one scan. {0} is the placeholder for the column."""
    struct_exprs = (
        f"struct({sql_literal(column)} AS column_name, "
        + ", ".join(
            f"{template.format(quoted(column))} AS {name}"
            for name, template in aggregates.items()
        )
        + ")"
        for column in columns
    )
    return rows.selectExpr(f"array({', '.join(struct_exprs)}) AS figures").selectExpr(
        "inline(figures)"
    )


def _union_checks(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the rows of several checks, tagged by `check_no`, so the checks share shuffles."""
    return union_all(
        df.selectExpr(f"{check_no} AS check_no", "*") for check_no, df in enumerate(dfs)
    )


def _aggregate_per_check(
    rows: DataFrame, names: Iterable[str], **aggregates: str
) -> DataFrame:
    """Compute SQL aggregates per `check_no`, labeled by `check_name`. Checks with no rows are included."""
    checks = create_small_dataframe(
        rows.sparkSession, enumerate(names), "check_no int, check_name string"
    )
    totals = (
        union_all([rows, checks.select("check_no")])
        .groupBy("check_no")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
    )
    return totals.join(checks, "check_no").select("check_name", *aggregates)
