"""Streaming jobs for order states and daily late and overdue order counts. Updates are delivered at least once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import (
    distinct_dates_sql,
    month_start_sql,
    months_of,
    date_filter_sql,
)
from tillhouse.jobs.upsert import upsert
from tillhouse.operators.constraints import Table
from tillhouse.operators.joins import prefilter_by_batch_keys
from tillhouse.plans.order_states import (
    IS_LATE,
    IS_OVERDUE,
    UPDATE_RANK,
    get_latest_states,
)
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.store import Snapshot, Transaction
from tillhouse.streaming.runner import StreamJob

ORDER_STATES = Table("order_states", ("order_id",))
OVERDUE_ALERTS = Table("overdue_alerts", ("export_date",))
PROCESSED_UPDATE_IDS = "order_state_update_ids"
ALERT_SIGNALS = "overdue_alert_signals"

# Updates with a null or pre-1970 timestamp go to the 1970-01-01 partition.
_EXPORT_DATE = "greatest(date(exported_at), DATE '1970-01-01')"


def filter_new_updates(snapshot: Snapshot, updates: DataFrame) -> DataFrame:
    """Return deduplicated updates that have not been processed yet.

    A redelivered update has the same export date, so only the batch's date partitions are scanned.
    """
    batch_df = updates.filter("order_id IS NOT NULL").selectExpr(
        "*", f"{_EXPORT_DATE} AS export_date"
    )
    if not snapshot.has(PROCESSED_UPDATE_IDS):
        return batch_df.distinct()
    dates = batch_df.selectExpr(distinct_dates_sql("export_date")).first()[0].split()
    processed_df = snapshot.read(PROCESSED_UPDATE_IDS).filter(
        date_filter_sql("export_date", dates)
    )
    return batch_df.distinct().join(
        prefilter_by_batch_keys(processed_df, updates, "update_id"),
        "update_id",
        "left_anti",
    )


def _apply_states(change: Transaction, updates: DataFrame, load_time: datetime) -> None:
    """Upsert new updates and record their IDs, so that redeliveries are deduplicated however late they arrive."""
    new_df = checkpoint(filter_new_updates(change, updates))
    update_ids_df = new_df.select("update_id", "export_date").hint(
        "rebalance", "export_date"
    )
    merge_exprs = {"update_count": "old.update_count + new.update_count"}
    run_concurrently(
        change.spark,
        lambda: upsert(
            change,
            ORDER_STATES,
            get_latest_states(new_df),
            load_time,
            rank=UPDATE_RANK,
            combine=merge_exprs,
        ),
        lambda: change.append(
            PROCESSED_UPDATE_IDS, update_ids_df, partition_by=["export_date"]
        ),
    )


def _apply_alerts(change: Transaction, updates: DataFrame, load_time: datetime) -> None:
    """Append alert signals and recompute the counts for the batch's dates. Distinct counts ignore redeliveries."""
    signals_df = updates.filter(
        "exported_at IS NOT NULL AND order_id IS NOT NULL"
    ).selectExpr(
        "string(date(exported_at)) AS export_day",
        "update_id",
        f"IF({IS_LATE}, order_id, NULL) AS late_order",
        f"IF({IS_OVERDUE}, order_id, NULL) AS overdue_order",
        f"{month_start_sql('exported_at')} AS export_month",
    )
    metric_exprs = {"days": distinct_dates_sql("export_day")}
    days = change.append(
        ALERT_SIGNALS, signals_df, partition_by=["export_month"], observe=metric_exprs
    )["days"].split()
    daily_counts_df = (
        change.read(ALERT_SIGNALS)
        .filter(date_filter_sql("export_month", months_of(days)))
        .filter(col("export_day").isin(days))
        .groupBy(expr("date(export_day) AS export_date"))
        .agg(
            expr("count(DISTINCT update_id) AS update_count"),
            expr("count(DISTINCT late_order) AS late_orders"),
            expr("count(DISTINCT overdue_order) AS overdue_orders"),
        )
    )
    upsert(change, OVERDUE_ALERTS, daily_counts_df, load_time)


ORDER_STATES_JOB = StreamJob("order_states", "order_updates", _apply_states)
OVERDUE_ALERTS_JOB = StreamJob("overdue_alerts", "order_updates", _apply_alerts)
