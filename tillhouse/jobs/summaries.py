"""Dashboard summary tables, refreshed incrementally from the fact table by recomputing only the affected periods."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.dates import calendar_parts, months_of, date_filter_sql
from tillhouse.plans.metrics import aggregate_measures
from tillhouse.plans.tables import FACT
from tillhouse.plans.views import REVENUE_MEASURES, VOLUME_MEASURES
from tillhouse.sources.store import Snapshot, Transaction

_PURCHASE_DATE = "date(order_purchase_timestamp)"


class SummaryTable(NamedTuple):
    """Measures aggregated by purchase day or month. `name` is the table name and `column` is the period column."""

    name: str
    column: str
    is_monthly: bool
    measures: tuple[str, ...]

    def of(self, lines: DataFrame) -> DataFrame:
        period_expr = "purchase_month" if self.is_monthly else _PURCHASE_DATE
        return aggregate_measures(
            lines.selectExpr("*", f"{period_expr} AS {self.column}"),
            self.measures,
            [self.column],
        )


DAILY_REVENUE = SummaryTable(
    "daily_revenue",
    "purchase_date",
    False,
    (*REVENUE_MEASURES, *VOLUME_MEASURES, "average_order_value"),
)
MONTHLY_REVENUE = SummaryTable(
    "monthly_revenue",
    "month_start_date",
    True,
    (
        "total_revenue",
        *VOLUME_MEASURES,
        "average_order_value",
        "late_delivery_rate",
        "average_delivery_days",
    ),
)
SUMMARIES = {summary.name: summary for summary in (DAILY_REVENUE, MONTHLY_REVENUE)}


def mark_stale(txn: Transaction, dates: frozenset[str]) -> None:
    """Mark the given dates as stale for each existing summary, in the same commit as the fact table changes."""
    for name in filter(txn.has, SUMMARIES):
        txn.progress[_stale_days_key(name)] = sorted(
            dates.union(txn.progress.get(_stale_days_key(name), []))
        )


def refresh_summary(txn: Transaction, summary: SummaryTable) -> None:
    """Build or incrementally refresh a summary. `touched` flags the periods recomputed by the last non-empty refresh.

    Only fact table partitions containing stale dates are read. Periods with no remaining lines are removed.
    """
    lines = txn.read(FACT.name)
    if not txn.has(summary.name):
        txn.write(summary.name, summary.of(lines).selectExpr("*", "false AS touched"))
        return
    stale_dates = txn.progress.pop(_stale_days_key(summary.name), [])
    if not stale_dates:
        return
    stale_months = months_of(stale_dates)
    is_stale = date_filter_sql(
        summary.column, stale_months if summary.is_monthly else stale_dates
    )
    recomputed = summary.of(
        lines.filter(date_filter_sql("purchase_month", stale_months))
    ).filter(is_stale)
    unchanged = txn.read(summary.name).filter(f"NOT {is_stale}").drop("touched")
    txn.write(
        summary.name,
        recomputed.unionByName(unchanged)
        .selectExpr("*", f"{is_stale} AS touched")
        .hint("rebalance"),
    )


def get_latest_month_daily_metrics(snapshot: Snapshot) -> DataFrame:
    """Return daily metrics for the latest purchase month, pruning the scan to that partition and three columns."""
    lines = snapshot.read(FACT.name)
    partitions = (
        lines.filter(date_filter_sql("purchase_month", [month]))
        for month in snapshot.partitions(FACT.name)[::-1]
    )
    latest_month_lines = next(
        (partition for partition in partitions if not partition.isEmpty()),
        lines.limit(0),
    )
    measures = ("total_revenue", *VOLUME_MEASURES, "average_order_value")
    daily_metrics = DAILY_REVENUE._replace(measures=measures).of(latest_month_lines)
    return daily_metrics.select(
        "purchase_date",
        calendar_parts("purchase_date")["is_weekend"].alias("is_weekend"),
        *measures,
    )


def _stale_days_key(summary_name: str) -> str:
    return f"stale_days/{summary_name}"
