"""Command-line interface: `python -m tillhouse --warehouse <folder> <command>`.

Results are printed as JSON Lines. The exit status is 1 if an audit or a saved query fails, and 2 if the request
or its input is invalid.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import comments, delivery, forecasts, sales, themes
from tillhouse.jobs import facts, full_load, landed_files, summaries
from tillhouse.operators.frames import json_object
from tillhouse.plans import metrics, research
from tillhouse.plans.star import Star, StoredStar
from tillhouse.plans.tables import DATE_ROLES
from tillhouse.quality.audit import audit
from tillhouse.quality.validation import Expectations
from tillhouse.serving import adhoc, catalog, suite
from tillhouse.session import build_session
from tillhouse.sources.exports import Exports
from tillhouse.sources.json_lines import to_json_compatible, write_json_lines
from tillhouse.sources.store import MissingTableError, Warehouse
from tillhouse.streaming import dimensions, order_items, order_updates, runner

STREAMS: dict[str, Callable[[Exports], runner.StreamJob]] = {
    "fact": order_items.fact_job,
    "daily-revenue": order_items.daily_revenue_job,
    "order-states": lambda _: order_updates.ORDER_STATES_JOB,
    "overdue-alerts": lambda _: order_updates.OVERDUE_ALERTS_JOB,
    "reviews": lambda _: dimensions.REVIEWS_JOB,
    "notes": lambda _: dimensions.NOTES_JOB,
}

ANALYSES: dict[str, Callable[[Star], DataFrame]] = {
    "drilldown": delivery.drilldown,
    "lanes": delivery.lanes,
    "stages": delivery.lateness_by_stage,
    "percentiles": delivery.percentiles_by_state,
    "hubs": delivery.hubs,
    "cohorts": sales.buyer_cohorts,
    "bundles": sales.product_bundles,
    "complaints": themes.complaint_themes,
    "note-coverage": research.note_coverage,
    "search-strings": research.search_strings,
}

FORECASTS: dict[str, Callable[[Star, datetime], DataFrame]] = {
    "lateness": forecasts.forecast_lateness,
    "delivery-days": forecasts.forecast_delivery_days,
    "low-reviews": lambda star, cutoff: comments.score_low_review_probability(
        star.table("dim_review"), cutoff
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return (
            options.run(Warehouse(spark or build_session(), options.warehouse), options)
            or 0
        )
    except (ValueError, MissingTableError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Run the full load or selected stages. Rerun with the same --load-time to resume an interrupted load."""
    expected = None
    if options.expect:
        config = json.loads(
            Path(options.expect).read_text(encoding="utf-8"), parse_float=Decimal
        )
        expected = Expectations(config.get("row_counts", {}), config.get("totals", {}))
    exports = _exports(warehouse, options)
    stages = options.stage or list(full_load.STAGES)
    stages_run = full_load.run_load(
        warehouse,
        exports,
        options.load_time,
        stages,
        strict=options.strict,
        expected=expected,
    )
    _print_json_lines(
        [{"load_time": options.load_time.isoformat(), "stages_run": stages_run}]
    )


def _reload(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert a newer full export and count the new, changed and missing rows per table."""
    _output_rows(
        full_load.reload_tables(
            warehouse, _exports(warehouse, options), options.load_time
        )
    )


def _absorb_updates(warehouse: Warehouse, options: Namespace) -> None:
    """Merge late-arriving and corrected orders into the fact table."""
    with warehouse.transaction() as txn:
        merge_result = facts.merge_order_updates(
            txn, _exports(warehouse, options), options.load_time
        )
    _print_json_lines(
        [{"inserted": merge_result.inserted, "updated": merge_result.updated}]
    )


def _customer_files(warehouse: Warehouse, options: Namespace) -> None:
    """Apply the landed customer files to the customer dimension."""
    with warehouse.transaction() as txn:
        outcomes = landed_files.apply_customer_files(
            txn, _exports(warehouse, options)["csv_files"]
        )
    _output_rows(outcomes.groupBy("outcome").count())


def _refresh(warehouse: Warehouse, _: Namespace) -> None:
    """Build or refresh the daily and monthly revenue tables."""
    with warehouse.transaction() as txn:
        for summary in summaries.SUMMARIES.values():
            summaries.refresh_summary(txn, summary)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest the Parquet files added to a landing folder since the last run."""
    job = STREAMS[options.job](_exports(warehouse, options))
    stream_df = runner.read_landing_stream(
        warehouse.spark, options.landing, job.source, options.files_per_batch
    )
    runner.start(warehouse, job, stream_df, options.every).awaitTermination()


def _retry_rejects(warehouse: Warehouse, options: Namespace) -> None:
    """Reprocess rejected streaming items whose orders and dimension rows have since arrived."""
    with warehouse.transaction() as txn:
        still_rejected = order_items.retry_rejected_items(
            txn, _exports(warehouse, options), options.load_time
        )
    _print_json_lines([{"still_rejected": still_rejected}])


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Register the tables and views in a catalog database for dashboards. They are updated on every commit."""
    database = options.database or catalog.database_of(warehouse)
    _print_json_lines(
        [{"database": database, "published": catalog.publish(warehouse, database)}]
    )


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact a table's recent batches into one layer of well-sized files."""
    with warehouse.transaction() as txn:
        txn.compact(options.table)


def _unused(warehouse: Warehouse, options: Namespace) -> None:
    """List the folders not referenced by recent commits. Nothing is deleted."""
    _print_json_lines(
        {"folder": folder} for folder in warehouse.unused_folders(options.commits_kept)
    )


def _audit(warehouse: Warehouse, _: Namespace) -> int:
    """Check all data quality rules, unique keys and foreign keys."""
    result = audit(warehouse.snapshot())
    _output_rows(result.broken_rules)
    return 0 if result.passed else 1


def _questions(warehouse: Warehouse, options: Namespace) -> int:
    """Run a suite of saved queries."""
    results = suite.run_suite(warehouse, suite.read_suite(options.suite))
    _output_rows(results)
    return 0 if results.filter("status = 'FAIL'").isEmpty() else 1


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a single read-only SQL query."""
    star = StoredStar(warehouse.snapshot())
    _output_rows(
        adhoc.select(
            warehouse.spark, options.statement, star, options.max_rows or None
        ),
        options.output,
    )


def _metrics(warehouse: Warehouse, options: Namespace) -> None:
    """Compute approved metrics, or list their definitions if none is specified."""
    if not options.names:
        _print_json_lines(metrics.list_metrics())
        return
    star = StoredStar(warehouse.snapshot())
    _output_rows(
        metrics.compute_metrics(
            star, options.names, options.by, options.where, options.date_role
        ),
        options.output,
    )


def _analyze(warehouse: Warehouse, options: Namespace) -> None:
    """Run the selected analysis."""
    _output_rows(
        ANALYSES[options.analysis](StoredStar(warehouse.snapshot())), options.output
    )


def _forecast(warehouse: Warehouse, options: Namespace) -> None:
    """Train on data before a cutoff, and score the orders or reviews from then on."""
    _output_rows(
        FORECASTS[options.subject](StoredStar(warehouse.snapshot()), options.since),
        options.output,
    )


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export a full table or view as JSON Lines."""
    _output_rows(
        catalog.relation(StoredStar(warehouse.snapshot()), options.relation),
        options.output,
    )


def _describe(warehouse: Warehouse, options: Namespace) -> None:
    """Describe a table or view, or list them all."""
    star = StoredStar(warehouse.snapshot())
    _print_json_lines(
        [catalog.describe(star, options.relation)]
        if options.relation
        else catalog.list_relations(star)
    )


def _columns(warehouse: Warehouse, options: Namespace) -> None:
    """List each column's type, nullability and foreign key, for all or selected relations."""
    star = StoredStar(warehouse.snapshot())
    _output_rows(
        catalog.describe_columns(
            warehouse.spark, star, options.relations or catalog.RELATIONS
        )
    )


def _exports(warehouse: Warehouse, options: Namespace) -> Exports:
    return Exports(warehouse.spark, options.exports, dict(options.file))


def _output_rows(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        _print_json_lines([{"written": write_json_lines(df, output_dir)}])
        return
    lines = to_json_compatible(df).selectExpr(json_object("*"))
    for (line,) in lines.toLocalIterator():
        print(line)


def _print_json_lines(records: Iterable[dict]) -> None:
    for record in records:
        print(json.dumps(record))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    input_args, load_time_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    input_args.add_argument(
        "--exports", default=".", help="the folder of the input tables or files"
    )
    input_args.add_argument(
        "--file", nargs=2, action="append", default=[], metavar=("INPUT", "FILE_NAME")
    )
    load_time_args.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None),
    )
    output_args.add_argument(
        "--output", help="write JSON Lines files under this folder instead of printing"
    )

    load_parser = add_command("load", _load, input_args, load_time_args)
    load_parser.add_argument("--stage", action="append", choices=full_load.STAGES)
    load_parser.add_argument(
        "--strict", action="store_true", help="stop at a broken rule or a failed check"
    )
    load_parser.add_argument(
        "--expect", help='a JSON file with the expected "row_counts" and "totals"'
    )
    add_command("reload", _reload, input_args, load_time_args)
    add_command("absorb-updates", _absorb_updates, input_args, load_time_args)
    add_command("customer-files", _customer_files, input_args)
    add_command("refresh", _refresh)
    stream_parser = add_command("stream", _stream, input_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("landing")
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    add_command("retry-rejects", _retry_rejects, input_args, load_time_args)
    add_command("publish", _publish).add_argument("database", nargs="?")
    add_command("compact", _compact).add_argument("table")
    add_command("unused", _unused).add_argument("--commits-kept", type=int, default=10)

    add_command("audit", _audit)
    add_command("questions", _questions).add_argument(
        "--suite", help="a TOML, JSON or YAML file"
    )
    sql_parser = add_command("sql", _sql, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--max-rows", type=int, default=adhoc.DEFAULT_MAX_ROWS, help="0 for all rows"
    )
    metrics_parser = add_command("metrics", _metrics, output_args)
    metrics_parser.add_argument("names", nargs="*")
    metrics_parser.add_argument("--by", nargs="+", default=[])
    metrics_parser.add_argument("--where")
    metrics_parser.add_argument(
        "--date-role", choices=DATE_ROLES, default=metrics.DEFAULT_DATE_ROLE
    )
    add_command("analyze", _analyze, output_args).add_argument(
        "analysis", choices=ANALYSES
    )
    forecast_parser = add_command("forecast", _forecast, output_args)
    forecast_parser.add_argument("subject", choices=FORECASTS)
    forecast_parser.add_argument("--since", type=datetime.fromisoformat, required=True)
    export_parser = add_command("export", _export)
    export_parser.add_argument("relation")
    export_parser.add_argument("output")
    add_command("describe", _describe).add_argument("relation", nargs="?")
    add_command("columns", _columns).add_argument("relations", nargs="*")
    return parser
