"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from tillhouse.llm.words import null_to_empty
from tillhouse.session import stored


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a `with` block, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each named expression with its sum over the preceding rows of the same key.

    A plain window would send all rows of a key to one task. Instead, rows are split by `bucket`, a coarse value that
    must be non-decreasing along `order_by`: sums run within each bucket, and only one total per bucket carries forward.
    """
    df = df.withColumn("_cell", struct(*keys, bucket.alias("_stretch")))
    key_window = Window.partitionBy(*(f"_cell.{key}" for key in keys)).orderBy(
        "_cell._stretch"
    )
    bucket_window = Window.partitionBy("_cell").orderBy(*order_by)

    def sum_preceding(expr: Column | str, window) -> Column:
        return coalesce(
            F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals_df = df.groupBy("_cell").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    offsets_df = totals_df.withColumns(
        {name: sum_preceding(name, key_window) for name in exprs}
    )
    prefix_sums = {
        name: col(name) + sum_preceding(expr, bucket_window)
        for name, expr in exprs.items()
    }
    # Use a sort-merge join: the window needs this shuffle anyway, so broadcasting would gain nothing.
    return (
        df.join(offsets_df.hint("merge"), "_cell")
        .withColumns(prefix_sums)
        .drop("_cell")
    )


def hash_join_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join with `narrow_df` as the build side, to avoid sorting the text-heavy rows of `wide_df`."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), on, how)


def join_deduplicated_docs(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Join each id to its full document as a `row` struct, choosing the minimum text when the id is duplicated.

    `n_rows` in `ids_df` is the row count per `doc_id`, so only the texts of duplicated ids need to be aggregated.
    """
    ids_df = stored(ids_df, "ids")
    rows_df = docs_df.select("doc_id", struct("*").alias("row"))
    unique_df = hash_join_narrow(rows_df, ids_df.filter("n_rows = 1"), "doc_id")
    duplicate_groups = rows_df.join(
        stored(ids_df.filter("n_rows > 1"), "repeated"), "doc_id"
    ).groupBy(*ids_df.columns)
    return unique_df.unionByName(
        duplicate_groups.agg(min_by("row", null_to_empty("row.text")).alias("row"))
    )
