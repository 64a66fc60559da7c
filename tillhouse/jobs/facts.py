"""Load the order item fact table from full exports and from late-arriving or corrected orders."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tillhouse.functions.dates import month_start_sql, date_filter_sql
from tillhouse.jobs.summaries import mark_stale
from tillhouse.jobs.upsert import UpsertResult, upsert
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.joins import prefilter_by_batch_keys, anti_join, require_unique
from tillhouse.plans import dimensions
from tillhouse.plans.fact import (
    LINE_KEY,
    ParentTables,
    find_excluded_items,
    select_valid_lines,
    order_lines,
    select_rejected_items,
    sifted_items,
)
from tillhouse.plans.order_states import UPDATE_RANK, get_latest_states
from tillhouse.plans.star import StoredStar
from tillhouse.plans.tables import (
    CORE_DIMENSIONS,
    DIM_DATE,
    DIM_PAYMENT_SUMMARY,
    DIM_REVIEW,
    FACT,
)
from tillhouse.quality.audit import report_broken_rows
from tillhouse.session import cached, checkpoint, run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import ORDER_TIMESTAMPS, RAW_SCHEMAS
from tillhouse.sources.store import Snapshot, Transaction

SKIPPED_ITEMS = "skipped_order_items"
FACT_REJECTS = "fact_rejects"
FACT_FINDINGS = "fact_findings"

# Progress key for the last commit that may have written lines to month partitions that running streams don't expect.
LINES_MOVED = "lines_moved"


class FactLoadResult(NamedTuple):
    """Row counts by outcome for a fact load, plus the number of data quality findings."""

    raw_rows: int
    skipped_rows: int
    duplicate_rows: int
    inserted: int
    updated: int
    changed: int
    kept: int
    findings: int


def load_facts(
    txn: Transaction, exports: Exports, load_time: datetime, *, strict: bool = False
) -> FactLoadResult:
    """Build fact rows against the stored dimensions and upsert them. Fails on duplicate order IDs.

    Rejected items are written to `skipped_order_items` with their rejection reasons. Lines that violate a data quality
    rule are loaded and reported in `fact_findings`. In `strict` mode, violations fail the load.
    """
    exports.verify(["raw_orders", "raw_order_items"])
    require_unique(exports["raw_orders"], ["order_id"], "raw_orders")
    parents = StoredStar(txn).parents(exports["raw_orders"]).measured()
    observation = Observation()
    metric_exprs = ("coalesce(sum(copies), 0) AS items", "count(1) AS distinct_items")
    with cached(sifted_items(exports["raw_order_items"], parents)) as classified_items:
        observed_items = classified_items.observe(observation, *map(expr, metric_exprs))
        result, skipped_count = run_concurrently(
            txn.spark,
            lambda: upsert_lines(
                txn, select_valid_lines(classified_items), load_time, is_cached=True
            ),
            lambda: txn.write(
                SKIPPED_ITEMS, select_rejected_items(observed_items).hint("rebalance")
            )["rows"],
        )
    finding_count = report_broken_rows(
        txn, {FACT: result.broken_rules}, load_time, FACT_FINDINGS, strict=strict
    )
    raw_count = observation.get["items"]
    distinct_count = observation.get["distinct_items"]
    upsert_counts = result.inserted, result.updated, result.changed, result.kept
    return FactLoadResult(
        raw_count,
        skipped_count,
        raw_count - distinct_count,
        *upsert_counts,
        finding_count,
    )


def load_lines(txn: Transaction, exports: Exports, load_time: datetime) -> UpsertResult:
    """Upsert only the exported order lines. This is sufficient for dashboards that don't use dimensions."""
    exports.verify(["raw_orders", "raw_order_items"])
    require_unique(exports["raw_orders"], ["order_id"], "raw_orders")
    parents = get_parent_tables(txn, exports, exports["raw_orders"])
    return upsert_lines(
        txn, order_lines(exports["raw_order_items"], parents), load_time
    )


def merge_order_updates(
    txn: Transaction, exports: Exports, load_time: datetime
) -> UpsertResult:
    """Rebuild the lines of each order in `order_updates` from its latest state and merge them into the fact table.

    Each line tracks its source update, so an older update arriving in a later run can't overwrite newer data. Any
    update takes precedence over an exported line. Lines whose new state is rejected are left unchanged. If the
    warehouse has dimensions, new dates and orders are added to them in the same commit, so no full load is needed first.
    """
    exports.verify(["order_updates", "raw_order_items"])
    orders = checkpoint(
        get_latest_states(exports["order_updates"]).select(
            *exports["order_updates"].columns
        )
    )
    if _has_dimensions(txn):
        _add_late_arriving_members(txn, orders, load_time)
    items = checkpoint(
        prefilter_by_batch_keys(exports["raw_order_items"], orders, "order_id")
    )
    lines = order_lines(items, get_batch_parent_tables(txn, exports, orders, items))
    return upsert_lines(txn, lines, load_time, rank=UPDATE_RANK)


def upsert_lines(
    txn: Transaction,
    lines: DataFrame,
    load_time: datetime,
    rank: str | None = None,
    within: Callable[[DataFrame], str] | None = None,
    is_cached: bool = False,
) -> UpsertResult:
    """Upsert lines into the fact table and mark the affected dates as stale in the summary tables.

    The table is partitioned by purchase month, and only partitions containing the batch's orders are read. Callers can
    supply the partition filter through `within`; otherwise it is derived by scanning the fact table's order IDs.
    """

    def build_partition_filter(batch: DataFrame) -> str:
        return date_filter_sql(
            "purchase_month",
            get_purchase_months(
                prefilter_by_batch_keys(txn.read(FACT.name), batch, "order_id")
            ),
        )

    if within is None:
        txn.progress[LINES_MOVED] = txn.version + 1
    lines_with_month = lines.selectExpr(
        "*", f"{month_start_sql('order_purchase_timestamp')} AS purchase_month"
    )
    upsert_options = {
        "rank": rank,
        "days_of": "order_purchase_timestamp",
        "within": within or build_partition_filter,
    }
    result = upsert(
        txn, FACT, lines_with_month, load_time, is_cached=is_cached, **upsert_options
    )
    mark_stale(txn, result.days)
    return result


def get_purchase_months(lines: DataFrame) -> set[str]:
    """Collect the distinct `purchase_month` values as ISO dates. Low cardinality keeps the result small."""
    return set(
        lines.selectExpr("CAST(collect_set(purchase_month) AS array<string>)").first()[
            0
        ]
    )


def backfill_review_keys(
    txn: Transaction, orders: DataFrame, load_time: datetime
) -> None:
    """Backfill the review surrogate key on lines of the given orders that were loaded before their review arrived."""
    review_key = DIM_REVIEW.surrogate_key
    if txn.has(FACT.name) and review_key in txn.read(FACT.name).columns:
        lines_without_review = prefilter_by_batch_keys(
            txn.read(FACT.name).filter(f"{review_key} IS NULL"), orders, "order_id"
        )
        reviews = prefilter_by_batch_keys(
            txn.read(DIM_REVIEW.name).select("order_id", review_key), orders, "order_id"
        )
        updates = lines_without_review.select(*LINE_KEY, "purchase_month").join(
            reviews, "order_id"
        )
        upsert(
            txn,
            FACT,
            updates,
            load_time,
            within=lambda batch: date_filter_sql(
                "purchase_month", get_purchase_months(batch)
            ),
        )


def quarantine_items(txn: Transaction, exports: Exports) -> DataFrame:
    """Write exported items excluded from the fact table, including duplicates, to `fact_rejects` and return them."""
    parents = get_parent_tables(txn, exports, exports["raw_orders"])
    txn.write(FACT_REJECTS, find_excluded_items(exports["raw_order_items"], parents))
    return txn.read(FACT_REJECTS)


def get_parent_tables(
    snapshot: Snapshot, exports: Exports, orders: DataFrame, *, are_few: bool = False
) -> ParentTables:
    """Return the stored dimensions with their keys, or the exported IDs if the warehouse has no dimensions."""
    if _has_dimensions(snapshot):
        return StoredStar(snapshot).parents(orders, are_few=are_few)
    return ParentTables.from_exports(exports)._replace(orders=orders)


def get_batch_parent_tables(
    snapshot: Snapshot, exports: Exports, orders: DataFrame, items: DataFrame
) -> ParentTables:
    """Return the parent tables for a batch of items and orders, prefiltered by join key to avoid a full shuffle."""
    parents = get_parent_tables(snapshot, exports, orders, are_few=True)
    return parents._replace(
        customers=prefilter_by_batch_keys(parents.customers, orders, "customer_id")
    ).for_items(items)


def _has_dimensions(snapshot: Snapshot) -> bool:
    return all(snapshot.has(table.name) for table in CORE_DIMENSIONS)


def _add_late_arriving_members(
    txn: Transaction, orders: DataFrame, load_time: datetime
) -> None:
    """Insert missing order dates into the date dimension and add an unpaid payment summary for each new order."""
    empty_payments = create_small_dataframe(
        txn.spark, [], RAW_SCHEMAS["raw_order_payments"].simpleString()
    )
    members = {
        DIM_DATE: dimensions.build_calendar(
            dimensions.observed_dates(orders, *ORDER_TIMESTAMPS)
        ),
        DIM_PAYMENT_SUMMARY: dimensions.build_payment_summary_dimension(
            orders, empty_payments
        ),
    }
    for table, df in members.items():
        upsert(
            txn,
            table,
            anti_join(df, txn.read(table.name), *table.natural_key),
            load_time,
        )
