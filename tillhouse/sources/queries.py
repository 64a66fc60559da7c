"""Queries that read landed files or write exports. Each takes a session and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.landed_files import validate_landed_files
from tillhouse.plans.fact import LINE_KEY
from tillhouse.plans.star import RawStar
from tillhouse.quality.raw_checks import value_report
from tillhouse.session import create_scratch_dir
from tillhouse.sources import landed_csv
from tillhouse.sources.exports import Exports, unpack_export
from tillhouse.sources.json_lines import read_json_lines, write_json_lines
from tillhouse.sources.store import scratch_warehouse


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's required columns and return its status. Rejected files are quarantined."""
    with scratch_warehouse(spark).transaction() as txn:
        return validate_landed_files(txn, Exports(spark, data_dir)["csv_files"])


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed order files into typed records."""
    return landed_csv.read_orders(Exports(spark, data_dir)["csv_files"])


def ingest_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed order item files into typed records."""
    return landed_csv.read_order_items(Exports(spark, data_dir)["csv_files"])


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed review files into typed records."""
    return landed_csv.read_reviews(Exports(spark, data_dir)["csv_files"])


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full CSV export in `export_files` into nine typed tables and profile each column."""
    return value_report(unpack_export(Exports(spark, data_dir)["export_files"]))


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order lines as JSON Lines and read the result back."""
    timestamps = ["order_purchase_timestamp", "order_delivered_customer_date"]
    measures = [
        "product_revenue",
        "freight_value",
        "total_item_value",
        "delay_days",
        "is_late",
    ]
    order_lines = RawStar(Exports(spark, data_dir)).lines(
        "order_status", *timestamps, *measures
    )
    export_df = order_lines.selectExpr(
        *LINE_KEY,
        "order_status",
        f"date({timestamps[0]}) AS purchase_date",
        *timestamps,
        *measures,
    )
    output_dir = create_scratch_dir(spark, "export")
    write_json_lines(export_df, output_dir)
    return read_json_lines(spark, output_dir)
