"""Full load pipeline, from raw exports to a validated and published warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.money import money_sum_sql
from tillhouse.jobs.dimensions import load_dimensions
from tillhouse.jobs.facts import load_facts
from tillhouse.jobs.feeds import load_feeds
from tillhouse.operators.frames import create_small_dataframe, union_all
from tillhouse.plans.tables import FACT, TABLES
from tillhouse.quality.profile import profile_exports
from tillhouse.quality.validation import (
    Expectations,
    derive_expectations,
    validate_and_report,
)
from tillhouse.serving.catalog import publish
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.sources.store import Snapshot, Transaction, Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

# Stages in execution order, mapped to their required inputs.
STAGES = {
    "profile": tuple(RAW_SCHEMAS),
    "dimensions": tuple(RAW_SCHEMAS),
    "fact": ("raw_orders", "raw_order_items"),
    "validation": (),
    "notes": ("intelligence_feeds",),
    "views": (),
}

# Trial loads use fixed timestamps so that their results are reproducible.
TRIAL_LOAD_TIME = datetime(2023, 4, 1)
RELOAD_TIME = TRIAL_LOAD_TIME + timedelta(days=1)


class ValidationFailedError(ValueError):
    """Raised when a strict load doesn't match its expected counts and totals. The load is not published."""


def run_load(
    warehouse: Warehouse,
    exports: Exports,
    load_time: datetime,
    stages: Sequence[str] = tuple(STAGES),
    *,
    strict: bool = False,
    expected: Expectations | None = None,
) -> list[str]:
    """Run the selected stages in pipeline order and return the names of those that ran.

    `load_time` identifies the load. Each stage records it in the same commit as its tables, so rerunning an interrupted
    load skips exactly the completed stages. Publishing is a catalog operation and is always rerun.

    Rule violations and failed checks are reported, but only fail the load in `strict` mode. If `expected` is omitted,
    the load is validated against counts and totals derived from the exports.
    """
    if unknown_stages := [stage for stage in stages if stage not in STAGES]:
        raise ValueError(
            f"Unknown stage {unknown_stages[0]!r}. Valid stages: {', '.join(STAGES)}"
        )

    def validate(txn: Transaction) -> None:
        overall_result = validate_and_report(
            txn, expected or derive_expectations(exports)
        )[-1]
        if strict and not overall_result.passed:
            raise ValidationFailedError(
                f"{overall_result.actual} checks failed; see the validation report."
            )

    stage_handlers = {
        "profile": lambda txn: profile_exports(txn, exports),
        "dimensions": lambda txn: load_dimensions(
            txn, exports, load_time, strict=strict
        ),
        "fact": lambda txn: load_facts(txn, exports, load_time, strict=strict),
        "validation": validate,
        "notes": lambda txn: load_feeds(txn, exports["intelligence_feeds"], load_time),
    }
    progress = warehouse.snapshot().progress
    pending_stages = [
        stage
        for stage in STAGES
        if stage in stages and progress.get(f"stage/{stage}") != load_time.isoformat()
    ]
    exports.verify(
        dict.fromkeys(name for stage in pending_stages for name in STAGES[stage])
    )
    for stage in pending_stages:
        log.info("Load of %s: %s", load_time, stage)
        if stage == "views":
            publish(warehouse)
            continue
        with warehouse.transaction() as txn:
            stage_handlers[stage](txn)
            txn.progress[f"stage/{stage}"] = load_time.isoformat()
    return pending_stages


def reload_tables(
    warehouse: Warehouse, exports: Exports, load_time: datetime
) -> DataFrame:
    """Upsert a newer full export and return load metrics per table. Dimensions commit together, before the fact table.

    No rows are deleted: `kept` counts existing rows missing from the export. `changed` counts the `updated` rows whose
    values differ. Stored row counts and revenue are read back after the load.
    """
    with warehouse.transaction() as txn:
        results = load_dimensions(txn, exports, load_time).tables
    with warehouse.transaction() as txn:
        results[FACT.name] = load_facts(txn, exports, load_time)
    snapshot = warehouse.snapshot()

    def collect_table_metrics(table_name: str) -> tuple:
        revenue_expr = (
            money_sum_sql("total_item_value", "total_revenue")
            if table_name == FACT.name
            else "NULL"
        )
        result = results[table_name]
        stored_totals = (
            snapshot.read(table_name).selectExpr("count(1)", revenue_expr).first()
        )
        return (
            table_name,
            result.inserted,
            result.updated,
            result.changed,
            result.kept,
            *stored_totals,
        )

    count_fields = ", ".join(
        f"{name} bigint"
        for name in ("inserted", "updated", "changed", "kept", "stored_rows")
    )
    rows = map_concurrently(warehouse.spark, collect_table_metrics, results)
    return create_small_dataframe(
        warehouse.spark,
        rows,
        f"table_name string, {count_fields}, total_revenue decimal(38,2)",
    )


def run_trial_load(exports: Exports, stages: Sequence[str]) -> Warehouse:
    """Run the selected stages against a new scratch warehouse to preview the result of loading the exports."""
    warehouse = scratch_warehouse(exports.spark)
    run_load(warehouse, exports, TRIAL_LOAD_TIME, stages)
    return warehouse


def get_table_stats(snapshot: Snapshot) -> DataFrame:
    """Return the row count and distinct surrogate key count per stored table, plus total revenue for the fact table."""
    return union_all(
        snapshot.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(1) AS row_count",
            f"count(DISTINCT {table.surrogate_key}) AS key_count",
            *(
                [money_sum_sql("total_item_value", "total_revenue")]
                if table is FACT
                else []
            ),
        )
        for name, table in TABLES.items()
        if snapshot.has(name)
    )
