"""Trial runs of the load jobs. Each takes a Spark session and an input directory, loads a scratch warehouse, and
returns the resulting data or the job's metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.money import money_sum_sql
from tillhouse.jobs import facts, full_load, landed_files, summaries
from tillhouse.jobs.full_load import RELOAD_TIME, TRIAL_LOAD_TIME, run_trial_load
from tillhouse.jobs.upsert import upsert
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.merge import column_changes
from tillhouse.plans.fact import LINE_KEY
from tillhouse.plans.order_states import get_latest_states
from tillhouse.plans.star import StoredStar
from tillhouse.plans.tables import (
    DATE_ROLES,
    DIM_CUSTOMER,
    DIM_GEOLOCATION,
    DIM_PAYMENT_SUMMARY,
    FACT,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Exports, unpack_export
from tillhouse.sources.store import Warehouse, scratch_warehouse

_LOAD_TIMES_BY_RUN = {1: TRIAL_LOAD_TIME, 2: RELOAD_TIME}


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load, stopping after the dimensions and then resuming, and return statistics for each table."""
    exports = Exports(spark, data_dir)
    warehouse = run_trial_load(exports, ["profile", "dimensions"])
    full_load.run_load(warehouse, exports, TRIAL_LOAD_TIME)
    return full_load.get_table_stats(warehouse.snapshot())


def reload_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, reload from the newer export in `export_files`, and return load metrics for each table."""
    exports = Exports(spark, data_dir)
    newer_exports = unpack_export(exports["export_files"])
    return full_load.reload_tables(
        run_trial_load(exports, ["dimensions", "fact"]), newer_exports, RELOAD_TIME
    )


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table twice against stored dimensions and return a row count reconciliation for each run."""
    exports = Exports(spark, data_dir)
    warehouse = run_trial_load(exports, ["dimensions"])
    metric_names = ("raw_rows", "skipped_rows", "duplicate_rows", "inserted", "updated")
    run_reports = []
    for run_no, load_time in _LOAD_TIMES_BY_RUN.items():
        with warehouse.transaction() as txn:
            result = facts.load_facts(txn, exports, load_time)
        metric_exprs = [
            f"{run_no} AS run_no",
            *(f"{getattr(result, name)}L AS {name}" for name in metric_names),
        ]
        stored_total_exprs = [
            "count(1) AS stored_rows",
            money_sum_sql("total_item_value", "total_revenue"),
        ]
        run_reports.append(
            warehouse.read(FACT.name).selectExpr(*metric_exprs, *stored_total_exprs)
        )
    return run_reports[0].union(run_reports[1])


def fact_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and resolve each of its twelve surrogate keys to the referenced dimension row."""
    star = StoredStar(
        run_trial_load(Exports(spark, data_dir), ["dimensions", "fact"]).snapshot()
    )
    attributes_by_key = {
        "customer_sk": {"customer_id": "customer_id"},
        "product_sk": {"product_id": "product_id"},
        "seller_sk": {"seller_id": "seller_id"},
        "payment_summary_sk": {"primary_payment_type": "primary_payment_type"},
        "review_sk": {"review_count": "review_count"},
        "customer_geolocation_sk": {"customer_geolocation_zip": "zip_code_prefix"},
        "seller_geolocation_sk": {"seller_geolocation_zip": "zip_code_prefix"},
        **{
            role.key: {role.key.removesuffix("_sk"): "full_date"}
            for role in DATE_ROLES.values()
        },
    }
    return star.resolve(
        star.table(FACT.name).select(*LINE_KEY, *attributes_by_key), attributes_by_key
    )


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine exported items excluded from the fact table and return them with their rejection reasons."""
    with scratch_warehouse(spark).transaction() as txn:
        return facts.quarantine_items(txn, Exports(spark, data_dir)).drop(
            "shipping_limit_date", "freight_value"
        )


def upsert_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines, merge the order updates, and derive each line's merge action from its audit timestamps."""
    exports, warehouse = _create_warehouse_with_lines(spark, data_dir)
    with warehouse.transaction() as txn:
        facts.merge_order_updates(txn, exports, RELOAD_TIME)
    merged_at = timestamp_ntz_literal(RELOAD_TIME)
    action = when(col("created_at") == merged_at, "inserted").when(
        col("updated_at") == merged_at, "updated"
    )
    return warehouse.read(FACT.name).select(
        *LINE_KEY,
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "total_item_value",
        "delivery_days",
        "delay_days",
        "is_late",
        action.otherwise("kept").alias("action"),
    )


def order_update_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which exported values the order updates would populate, set to null or correct."""
    exports = Exports(spark, data_dir)
    return column_changes(
        exports["raw_orders"], get_latest_states(exports["order_updates"]), ["order_id"]
    )


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue summary, merge the order updates, and refresh the affected months."""
    exports, warehouse = _create_warehouse_with_lines(spark, data_dir)
    with warehouse.transaction() as txn:
        summaries.refresh_summary(txn, summaries.MONTHLY_REVENUE)
    with warehouse.transaction() as txn:
        facts.merge_order_updates(txn, exports, RELOAD_TIME)
        summaries.refresh_summary(txn, summaries.MONTHLY_REVENUE)
    return warehouse.read(summaries.MONTHLY_REVENUE.name)


def latest_month_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines and return daily metrics for the latest purchase month."""
    _, warehouse = _create_warehouse_with_lines(spark, data_dir)
    return summaries.get_latest_month_daily_metrics(warehouse.snapshot())


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to exported orders, then to updated orders, and return each order's key after each load."""
    exports = Exports(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    table = DIM_PAYMENT_SUMMARY
    surrogate_key = DIM_PAYMENT_SUMMARY.surrogate_key
    for source, load_time in (
        ("raw_orders", TRIAL_LOAD_TIME),
        ("order_updates", RELOAD_TIME),
    ):
        with warehouse.transaction() as txn:
            upsert(
                txn,
                table,
                exports[source].select("order_id").dropna().distinct(),
                load_time,
            )
    initial_keys = (
        warehouse.snapshot(version=1)
        .read(table.name)
        .selectExpr("order_id", f"{surrogate_key} AS sk_before")
    )
    joined = warehouse.read(table.name).join(initial_keys, "order_id", "left")
    return joined.selectExpr(
        "order_id",
        "IF(sk_before IS NULL, 2, 1) AS first_load",
        "updated_at > created_at AS reloaded",
        "sk_before",
        f"{surrogate_key} AS sk_after",
    )


def _create_warehouse_with_lines(
    spark: SparkSession, data_dir: str
) -> tuple[Exports, Warehouse]:
    exports = Exports(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    with warehouse.transaction() as txn:
        facts.load_lines(txn, exports, TRIAL_LOAD_TIME)
    return exports, warehouse
