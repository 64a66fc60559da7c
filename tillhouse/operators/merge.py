"""DataFrame transformations for upserts and surrogate key generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.frames import sql_literal, quoted

ACTION = "_action"
CHANGED = "_changed"

# Number of interleaved sequences used to allocate surrogate keys, one per write task.
KEY_SERIES = 1 << 21

# Rows whose keys differ only in a trailing integer column are shuffled together, in buckets of at most this size.
KEY_RUN = 16


def merge(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    keep: Sequence[str] = (),
    rank: str | None = None,
    combine: Mapping[str, str] | None = None,
    remember: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to write for an upsert of `batch`, one per key. `target` has unique keys, or is `None` if empty.

    A batch row overwrites the target row, including with nulls. Columns missing from the batch keep their values.
    `_action` indicates whether a key is 'inserted' or 'updated'.

    For matched keys:
      * `keep` lists columns that retain their target values;
      * `rank` is a SQL expression; the target row is kept if its rank is smaller, so arrival order doesn't matter;
      * `combine` maps columns to SQL expressions over the `old` and `new` rows, for running totals;
      * `remember` lists columns whose target values are added as `_previous_<column>`;
      * `_changed` indicates whether any of the `compare` columns changes value.

    Target values that are always overwritten aren't shuffled. `_changed` compares a 64-bit hash of them instead.
    """
    if target is None:
        previous_exprs = [
            f"IF(false, {column}, NULL) AS _previous_{column}" for column in remember
        ]
        return batch.selectExpr(
            "*", f"'inserted' AS {ACTION}", f"false AS {CHANGED}", *previous_exprs
        )

    target_columns = target.columns
    batch_types = dict(batch.dtypes)
    added_columns = {
        column: lit(None).cast(dtype)
        for column, dtype in batch_types.items()
        if column not in target_columns
    }
    same_type_scalars = [
        column
        for column, dtype in target.dtypes
        if batch_types.get(column) == dtype and "<" not in dtype
    ]
    overwritten = (
        []
        if rank
        else [
            column
            for column in same_type_scalars
            if column not in (*keys, *keep, *(combine or {}))
        ]
    )
    hash_args = [
        f"{quoted(column)} IS NULL, {quoted(column)}"
        for column in compare
        if column in overwritten
    ]
    metadata_exprs = [
        "true AS is_present",
        f"{rank or 0} AS merge_rank",
        f"xxhash64({', '.join(hash_args) or 0}) AS merge_hash",
    ]
    old = target.withColumns(added_columns).selectExpr("*", *metadata_exprs)
    new = batch.selectExpr("*", *metadata_exprs)

    def build_merge_expr(column: str) -> str:
        name = quoted(column)
        if column in keys or column in overwritten:
            return f"new.{name}"
        if column not in batch_types:
            return f"old.{name}"
        if column in keep:
            when_matched = f"old.{name}"
        else:
            when_matched = (combine or {}).get(
                column, f"IF(old.merge_rank < new.merge_rank, old.{name}, new.{name})"
            )
        return f"IF(old.is_present, {when_matched}, new.{name})"

    equality_checks = (
        f"{build_merge_expr(column)} <=> old.{quoted(column)}"
        for column in compare
        if column not in overwritten
    )
    is_unchanged = " AND ".join(
        ["new.merge_hash = old.merge_hash" if hash_args else "true", *equality_checks]
    )
    return (
        new.alias("new")
        .join(old.alias("old"), expr(_key_match_condition(keys, batch_types)), "left")
        .selectExpr(
            *(
                f"{build_merge_expr(column)} AS {quoted(column)}"
                for column in [*target_columns, *added_columns]
            ),
            f"IF(old.is_present, 'updated', 'inserted') AS {ACTION}",
            f"old.is_present IS NOT NULL AND NOT ({is_unchanged}) AS {CHANGED}",
            *(f"old.{column} AS _previous_{column}" for column in remember),
        )
    )


def _key_match_condition(keys: Sequence[str], dtypes: Mapping[str, str]) -> str:
    """Build the SQL join condition that matches `old` and `new` rows on their keys.

    Spark partitions only by the equi-join keys. Bucketing a trailing integer key therefore co-locates an order's line
    items, so their shared values compress well in both the shuffle and the output files.
    """
    *leading_keys, last_key = map(quoted, keys)
    if leading_keys and dtypes[keys[-1]] in ("int", "bigint"):
        last_condition = f"new.{last_key} DIV {KEY_RUN} = old.{last_key} DIV {KEY_RUN} AND (new.{last_key} ^ old.{last_key}) = 0"
    else:
        last_condition = f"new.{last_key} = old.{last_key}"
    return " AND ".join(
        [*(f"new.{name} = old.{name}" for name in leading_keys), last_condition]
    )


def column_changes(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the target values that would be `filled`, `cleared` or `corrected` by an upsert, per affected column."""
    columns = [
        column
        for column in target.columns
        if column in batch.columns and column not in keys
    ]
    stack_args = ", ".join(
        f"{sql_literal(column)}, old.{name} IS NULL, new.{name} IS NULL, old.{name} != new.{name}"
        for column, name in zip(columns, map(quoted, columns))
    )
    return (
        target.alias("old")
        .join(batch.alias("new"), list(keys))
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, filled, cleared, corrected)"
        )
        .filter("corrected OR filled != cleared")
        .groupBy("column_name")
        .agg(
            *(
                expr(f"count_if({change}) AS {change}")
                for change in ("filled", "cleared", "corrected")
            )
        )
    )


def with_surrogate_keys(df: DataFrame, column: str, after: int) -> DataFrame:
    """Assign a new surrogate key greater than `after` to every row that has none in `column`.

    Each task uses its own sequence, so no shuffle or sort is needed and keys can't collide as hashes would in a large
    table. Keys are not contiguous. Write the result directly, so that a task's keys are committed atomically with its
    files and a retry can't assign the same key twice.
    """
    row_index = f"monotonically_increasing_id() & {(1 << 33) - 1}"
    partition_id = f"IF(spark_partition_id() < {KEY_SERIES}, spark_partition_id(), raise_error('Too many write tasks'))"
    new_key = f"{after + 1}L + ({row_index}) * {KEY_SERIES} + {partition_id}"
    key = expr(
        f"coalesce({column}, {new_key}) AS {column}"
        if column in df.columns
        else f"{new_key} AS {column}"
    )
    return df.select(key, *(name for name in df.columns if name != column))
