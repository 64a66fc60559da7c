"""Upsert a batch into a stored table, the final step of every load and stream."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.dates import distinct_dates_sql, timestamp_ntz_literal
from tillhouse.operators.constraints import Rule, Table
from tillhouse.operators.joins import prefilter_by_batch_keys
from tillhouse.operators.merge import ACTION, CHANGED, merge, with_surrogate_keys
from tillhouse.plans.tables import AUDIT_COLUMNS, attribute_columns
from tillhouse.session import stored, workspace
from tillhouse.sources.store import COMPACTION_RATIO, LEAST_FILE_ROWS, Transaction

log = logging.getLogger(__name__)

# A task that writes multiple partitions sorts its rows by partition, so cap its input at what it can sort in memory.
ROWS_PER_TASK = 500_000


class UpsertResult(NamedTuple):
    """Row counts and validation results of an upsert.

    `inserted` and `updated` count the batch's new and existing keys, `changed` the updated keys whose values differ,
    and `kept` the stored keys absent from the batch. `broken_rules` lists the table rules violated by any batch row.
    """

    inserted: int
    updated: int
    changed: int
    kept: int
    broken_rules: tuple[Rule, ...]
    days: frozenset[str]


def upsert(
    txn: Transaction,
    table: Table,
    batch_df: DataFrame,
    load_time: datetime | None,
    *,
    keep: Sequence[str] = (),
    rank: str | None = None,
    combine: Mapping[str, str] | None = None,
    days_of: str | None = None,
    within: Callable[[DataFrame], str] | None = None,
    is_cached: bool = False,
) -> UpsertResult:
    """Merge a batch with one row per natural key into a table. Only the batch's rows are written, as a new layer.

    New rows get an immutable surrogate key and `created_at`, and all batch rows get `updated_at`. Both timestamps are
    set to `load_time`, or taken from the batch if that is `None`. See `merge` for `keep`, `rank` and `combine`.
    If `days_of` names a timestamp column, the result includes its current and previous ISO dates for the batch's keys.
    `within` builds a SQL predicate from the batch to prune the scan; it must match all stored rows with a batch key.
    The merge reads the batch several times, so the batch is materialized first unless `is_cached` is set.
    """
    if load_time is not None:
        batch_df = batch_df.withColumns(
            dict.fromkeys(AUDIT_COLUMNS, timestamp_ntz_literal(load_time))
        )
    merge_options = {
        "keep": ("created_at", *keep),
        "rank": rank,
        "combine": combine,
        "remember": [days_of] if days_of else [],
    }
    key_columns, existing_df = table.natural_key, None
    with workspace(txn.spark, "upsert") as scratch_dir:
        if txn.has(table.name):
            batch_df = batch_df if is_cached else stored(batch_df, "batch", scratch_dir)
            existing_df = prefilter_by_batch_keys(
                txn.read(table.name).filter(within(batch_df) if within else "true"),
                batch_df,
                *key_columns,
            )
        merged_df = merge(
            existing_df,
            batch_df,
            key_columns,
            compare=attribute_columns(table, batch_df.columns),
            **merge_options,
        )
        if table.partition_by:
            num_tasks = (
                _count_shuffle_free_tasks(txn, table, batch_df) if is_cached else None
            )
            # Rebalancing clusters each partition's rows into a few files and splits oversized partitions.
            merged_df = (
                merged_df.coalesce(num_tasks)
                if num_tasks
                else merged_df.hint("rebalance", *table.partition_by)
            )
        return _write_merged(txn, table, merged_df, days_of)


def _count_shuffle_free_tasks(
    txn: Transaction, table: Table, batch_df: DataFrame
) -> int | None:
    """Return the number of tasks to use for a partitioned write of the batch without an extra shuffle.

    Return `None` if that would produce small files, or if the tasks would have to merge with a much larger table.
    """
    num_rows, num_partitions = batch_df.selectExpr(
        "count(1)", f"count(DISTINCT {', '.join(table.partition_by)})"
    ).first()
    num_existing_rows = txn.tables[table.name].rows if txn.has(table.name) else 0
    if (
        num_partitions * LEAST_FILE_ROWS > ROWS_PER_TASK
        or num_existing_rows > COMPACTION_RATIO * num_rows
    ):
        return None
    return math.ceil(num_rows / ROWS_PER_TASK)


def _write_merged(
    txn: Transaction, table: Table, merged_df: DataFrame, days_of: str | None
) -> UpsertResult:
    """Assign surrogate keys and write the merged rows, collecting counts and rule checks as observed metrics."""
    metric_exprs = {"changed": f"count_if({CHANGED})"}
    columns = merged_df.columns
    rules_by_metric = {
        f"broke_{i}": rule
        for i, rule in enumerate(table.rules)
        if rule.column in columns
    }
    metric_exprs |= {
        name: f"bool_or(NOT ({rule.holds}))" for name, rule in rules_by_metric.items()
    }
    if days_of:
        metric_exprs["days"] = distinct_dates_sql(days_of, f"_previous_{days_of}")
    progress_key = f"last_key/{table.name}"
    if table.surrogate_key:
        last_surrogate_key = txn.progress.get(progress_key, 0)
        merged_df = with_surrogate_keys(
            merged_df, table.surrogate_key, after=last_surrogate_key
        )
        metric_exprs["last_key"] = (
            f"greatest(max({table.surrogate_key}), {last_surrogate_key}L)"
        )

    write_options = {
        "partition_by": table.partition_by,
        "key": table.natural_key,
        "replaces": f"{ACTION} = 'updated'",
    }
    metrics = txn.append(table.name, merged_df, observe=metric_exprs, **write_options)
    if table.surrogate_key:
        txn.progress[progress_key] = metrics["last_key"]
    inserted = metrics["rows"] - metrics["replaced"]
    updated = metrics["replaced"]
    log.info("%s: %d inserted, %d updated", table.name, inserted, updated)
    violated_rules = tuple(
        rule for name, rule in rules_by_metric.items() if metrics[name]
    )
    days = frozenset(metrics.get("days", "").split())
    return UpsertResult(
        inserted,
        updated,
        metrics["changed"],
        txn.tables[table.name].rows - metrics["rows"],
        violated_rules,
        days,
    )
