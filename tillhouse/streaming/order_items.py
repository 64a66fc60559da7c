"""Streaming loads of order items into the fact and daily revenue tables. Orders and dimensions are static inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start_sql, date_filter_sql
from tillhouse.jobs.facts import (
    LINES_MOVED,
    get_batch_parent_tables,
    get_purchase_months,
    get_parent_tables,
    upsert_lines,
)
from tillhouse.jobs.summaries import DAILY_REVENUE, refresh_summary
from tillhouse.operators.joins import prefilter_by_batch_keys, require_unique
from tillhouse.plans.fact import (
    ParentTables,
    select_valid_lines,
    select_rejected_items,
    sifted_items,
)
from tillhouse.plans.tables import CORE_DIMENSIONS, DIM_REVIEW, FACT
from tillhouse.session import cached, checkpoint, stored, run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import LINE_NO
from tillhouse.sources.store import Snapshot, Transaction
from tillhouse.streaming.runner import StreamJob

REJECTED_ITEMS = "streamed_item_rejects"


class PreparedOrders:
    """Order lookup data shared across a stream's micro-batches. Rebuilt only when another job changes its inputs.

    Reviews may be streaming concurrently, so their keys are looked up per micro-batch instead.
    """

    def __init__(self, exports: Exports):
        self._exports = exports
        self._basis = None

    def update(self, snapshot: Snapshot) -> None:
        """Join orders to their customers and keys, and find fact rows whose purchase month differs from the export."""
        dimensions = (
            snapshot.tables.get(table.name)
            for table in CORE_DIMENSIONS
            if table is not DIM_REVIEW
        )
        cache_key = snapshot.progress.get(LINES_MOVED), *dimensions
        if cache_key == self._basis:
            return
        orders_df = self._exports["raw_orders"]
        parents = get_parent_tables(
            snapshot, self._exports, orders_df
        ).with_customers_in_orders()
        materialized = {
            name: stored(getattr(parents, name), name)
            for name in ("orders", "products", "sellers")
        }
        self._parents, self._strays = parents._replace(**materialized), []
        if snapshot.has(FACT.name):
            exported_df = orders_df.selectExpr(
                "order_id", f"{month_start_sql('order_purchase_timestamp')} AS exported"
            )
            mismatched_df = (
                snapshot.read(FACT.name)
                .join(exported_df, "order_id")
                .filter("exported != purchase_month")
            )
            self._strays = (
                mismatched_df.selectExpr("string(exported)", "string(purchase_month)")
                .distinct()
                .collect()
            )
        self._basis = cache_key

    def parents_of(self, snapshot: Snapshot, items_df: DataFrame) -> ParentTables:
        orders_df = prefilter_by_batch_keys(self._parents.orders, items_df, "order_id")
        key = DIM_REVIEW.surrogate_key
        if key in orders_df.columns:
            reviews_df = prefilter_by_batch_keys(
                snapshot.read(DIM_REVIEW.name).select("order_id", key),
                items_df,
                "order_id",
            )
            orders_df = orders_df.drop(key).join(reviews_df, "order_id", "left")
        return self._parents._replace(orders=orders_df).for_items(items_df).measured()

    def months_of(self, lines_df: DataFrame) -> str:
        """Return a SQL predicate for the fact partitions that may contain existing lines of the same orders."""
        months = get_purchase_months(lines_df)
        return date_filter_sql(
            "purchase_month",
            months | {actual for month, actual in self._strays if month in months},
        )


def fact_job(exports: Exports) -> StreamJob:
    """Build a job that upserts each micro-batch into the fact table and appends rejects to `streamed_item_rejects`.

    For duplicate keys, the item with the lowest `line_no` is kept, regardless of arrival order.
    """
    require_unique(exports["raw_orders"], ["order_id"], "raw_orders")
    orders = PreparedOrders(exports)

    def apply_batch(txn: Transaction, items_df: DataFrame, load_time: datetime) -> None:
        orders.update(txn)
        with cached(
            sifted_items(items_df, orders.parents_of(txn, items_df))
        ) as validated_df:
            lines_df = select_valid_lines(validated_df)
            run_concurrently(
                txn.spark,
                lambda: upsert_lines(
                    txn,
                    lines_df,
                    load_time,
                    rank=LINE_NO,
                    within=orders.months_of,
                    is_cached=True,
                ),
                lambda: txn.append(
                    REJECTED_ITEMS,
                    select_rejected_items(validated_df).hint("rebalance"),
                ),
            )

    return StreamJob("fact", "raw_order_items", apply_batch)


def retry_rejected_items(
    txn: Transaction, exports: Exports, load_time: datetime
) -> int:
    """Load rejected items whose orders and dimensions have since arrived, and return the number still rejected."""
    require_unique(exports["raw_orders"], ["order_id"], "raw_orders")
    items_df = txn.read(REJECTED_ITEMS).drop("reason")
    orders_df = checkpoint(
        prefilter_by_batch_keys(exports["raw_orders"], items_df, "order_id")
    )
    validated_df = checkpoint(
        sifted_items(
            items_df, get_batch_parent_tables(txn, exports, orders_df, items_df)
        )
    )
    upsert_lines(txn, select_valid_lines(validated_df), load_time, rank=LINE_NO)
    return txn.write(REJECTED_ITEMS, select_rejected_items(validated_df))["rows"]


def daily_revenue_job(exports: Exports) -> StreamJob:
    """Extend `fact_job` to recompute the `daily_revenue` dates affected by each micro-batch in the same commit.

    Per-batch totals are not additive: an order's items can span batches, and a duplicate can replace a counted line.
    Both jobs share a checkpoint, so no file is loaded twice. On startup, this job catches up with `fact_job`'s loads.
    """
    base_job = fact_job(exports)

    def refresh_revenue(txn: Transaction) -> None:
        if txn.has(FACT.name):
            refresh_summary(txn, DAILY_REVENUE)

    def apply_batch(txn: Transaction, items_df: DataFrame, load_time: datetime) -> None:
        base_job.apply(txn, items_df, load_time)
        refresh_revenue(txn)

    return base_job._replace(apply=apply_batch, at_start=refresh_revenue)
