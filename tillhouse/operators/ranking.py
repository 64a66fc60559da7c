"""Helpers for deduplicating by key, ordering top-N results and filtering against the mean."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tillhouse.operators.frames import quoted


def rank_by(*criteria: str) -> str:
    """Build a composite SQL sort key from the criteria. Smaller values rank first."""
    return f"struct({', '.join(criteria)})"


def smallest(column: str) -> str:
    """Return ascending sort criteria for a column, nulls last."""
    return f"{column} IS NULL, {column}"


def desc_integer(column: str) -> str:
    """Return descending sort criteria for an integer, nulls last. Unlike negation, bitwise NOT can't overflow."""
    return f"{column} IS NULL, ~{column}"


def latest(column: str) -> str:
    """Return descending sort criteria for a TIMESTAMP_NTZ column, nulls last."""
    return f"{column} IS NULL, TIMESTAMP_NTZ '1970-01-01 00:00:00' - {column}"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: str,
    aggregates: Mapping[str, str] | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row with the smallest `sort_key`.

    `sort_key` must be a non-null SQL expression that ties only for identical rows. `aggregates` maps additional
    column names to SQL aggregates over all rows with the same key.

    Using an aggregate instead of a window reduces rows map-side before the shuffle, so hot keys cause no skew.
    Each row is packed into a struct, which Spark can't prune. Columns in `apart` go into a second struct, so a
    query that reads only one struct doesn't scan the other's columns.
    """
    aggregates = aggregates or {}
    value_columns = [
        column for column in df.columns if column not in (*keys, *aggregates)
    ]
    struct_by_column = {
        column: "apart" if column in apart else "main" for column in value_columns
    }
    columns_by_struct = {
        struct: [
            quoted(column)
            for column in struct_by_column
            if struct_by_column[column] == struct
        ]
        for struct in struct_by_column.values()
    }
    agg_exprs = [
        f"min_by(struct({', '.join(columns)}), {sort_key}) AS _{struct}"
        for struct, columns in columns_by_struct.items()
    ]
    agg_exprs += [f"{expr} AS {quoted(name)}" for name, expr in aggregates.items()]
    unpacked_columns = [
        f"_{struct}.{quoted(column)}" for column, struct in struct_by_column.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(*keys, *unpacked_columns, *aggregates)
    )


def sort_order(
    descending: Sequence[str], then_ascending: Sequence[str] = ()
) -> list[Column]:
    """Build a sort order with nulls last. The ascending columns break ties to keep results deterministic."""
    return [*map(desc_nulls_last, descending), *map(asc_nulls_last, then_ascending)]


def filter_at_least_mean(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is at or above its mean. Avoids division so that decimals compare exactly."""
    global_stats = df.selectExpr(
        f"struct(sum({column}) AS total, count({column}) AS size)"
    ).scalar()
    return (
        df.withColumn("overall", global_stats)
        .filter(f"{column} * overall.size >= overall.total")
        .drop("overall")
    )
