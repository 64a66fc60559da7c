"""Profiling and data quality queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillhouse.jobs.facts import FACT_FINDINGS
from tillhouse.jobs.full_load import run_trial_load
from tillhouse.quality import profile, raw_checks, raw_figures, validation
from tillhouse.sources.exports import Exports
from tillhouse.sources.store import scratch_warehouse


def profile_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of the nine exports, and return its first section: row, null and duplicate counts."""
    with scratch_warehouse(spark).transaction() as txn:
        profile.profile_exports(txn, Exports(spark, data_dir))
        return txn.read("profile_columns")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows for ten business keys, and write sample offending rows to a report."""
    with scratch_warehouse(spark).transaction() as txn:
        profile.write_sections(
            txn, Exports(spark, data_dir), ["profile_duplicate_keys"]
        )
        return txn.read("profile_duplicate_keys").drop("offending_rows")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan keys in nine foreign key relationships, with examples."""
    return raw_checks.orphan_keys(Exports(spark, data_dir))


def check_lookup_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lookup joins used by loads are many-to-one, and report fan-out from duplicate keys."""
    return raw_checks.lookup_cardinalities(Exports(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return raw_checks.column_cardinalities(Exports(spark, data_dir))


def order_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and null count of each order timestamp."""
    return raw_checks.order_date_ranges(Exports(spark, data_dir))


def order_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with out-of-sequence timestamps, and compute the percentage of delivered orders that were late."""
    return raw_checks.order_date_quality(Exports(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of raw order statuses and payment types."""
    return raw_checks.distributions(Exports(spark, data_dir))


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city and state spelling with its normalized form."""
    return raw_checks.place_spellings(Exports(spark, data_dir))


def raw_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control counts and totals from the raw data, before any cleaning."""
    return raw_figures.headline_figures(Exports(spark, data_dir))


def raw_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw revenue by unnormalized customer state."""
    return raw_figures.revenue_by_state(Exports(spark, data_dir))


def raw_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by raw revenue, grouped by English name."""
    return raw_figures.revenue_by_category(Exports(spark, data_dir))


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension and fact tables, and reconcile them with the source row counts and totals."""
    exports = Exports(spark, data_dir)
    snapshot = run_trial_load(exports, ["dimensions", "fact"]).snapshot()
    return validation.checks_to_dataframe(
        spark,
        validation.validate_and_report(
            snapshot, validation.derive_expectations(exports)
        ),
    )
