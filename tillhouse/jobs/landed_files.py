"""Validate and load the small incremental CSV files that land between full exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.jobs.dimensions import linked_to_places
from tillhouse.jobs.upsert import upsert
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ranking import first_per_key, desc_integer, latest, rank_by
from tillhouse.plans.dimensions import clean_address
from tillhouse.plans.tables import DIM_CUSTOMER
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources import landed_csv
from tillhouse.sources.store import Transaction

LANDED_FILE_CHECKS = "landed_file_checks"
CUSTOMER_FILE_OUTCOMES = "customer_file_outcomes"

FILE_RANK = rank_by(latest("received_at"), desc_integer("file_id"))


def validate_landed_files(txn: Transaction, files: DataFrame) -> DataFrame:
    """Validate each file and return the results.

    Results are written to `landed_file_checks`, partitioned by status. The content of rejected files is retained so
    that they can be fixed and resubmitted.
    """
    validated_files = landed_csv.validate_files(files).withColumn(
        "content", expr("IF(status = 'ok', NULL, content)")
    )
    txn.write(LANDED_FILE_CHECKS, validated_files, partition_by=["status"])
    return txn.read(LANDED_FILE_CHECKS).select(
        "file_id", "dataset", "status", "missing_columns", "record_count"
    )


def apply_customer_files(txn: Transaction, files: DataFrame) -> DataFrame:
    """Upsert customer files into the customer dimension and return each file's outcome and row counts.

    This is equivalent to loading the files sequentially, each at its `received_at` time. A file with missing columns
    is 'refused', and one that violates a dimension rule is 'rolled_back'; neither modifies the dimension. Outcomes are
    independent, so all files are validated together and the table is written once. Each customer row tracks its source
    file, so an older file arriving in a later run can't overwrite newer data.
    """
    files = files.filter("dataset = 'customers'")
    records = landed_csv.read_records(files, "customers").drop("unreadable")
    deduplicated = first_per_key(records, ["file_id", "customer_id"], "record_no").drop(
        "record_no"
    )
    cleaned = clean_address(deduplicated, "customer")
    violation_exprs = [
        f"({rule.holds}) IS FALSE"
        for rule in DIM_CUSTOMER.rules
        if rule.column in cleaned.columns
    ]
    checked_records = checkpoint(
        cleaned.selectExpr("*", f"{' OR '.join(violation_exprs)} AS breaks_rule")
    )

    accepted_records = anti_join(
        checked_records, checked_records.filter("breaks_rule"), "file_id"
    )
    first_seen_aggs = {
        "created_at": "min(received_at)",
        "first_file_id": f"min_by(file_id, {rank_by('received_at', 'file_id')})",
    }
    customers = first_per_key(
        accepted_records, ["customer_id"], FILE_RANK, first_seen_aggs
    )
    new_customers = customers.join(
        txn.read(DIM_CUSTOMER.name).select("customer_id"), "customer_id", "left_anti"
    )
    updates = customers.withColumn("updated_at", col("received_at")).drop(
        "first_file_id", "breaks_rule"
    )

    run_concurrently(
        txn.spark,
        lambda: upsert(
            txn,
            DIM_CUSTOMER,
            linked_to_places(txn, updates, "customer"),
            None,
            rank=FILE_RANK,
        ),
        lambda: txn.write(
            CUSTOMER_FILE_OUTCOMES,
            _summarize_file_outcomes(files, checked_records, new_customers),
        ),
    )
    return txn.read(CUSTOMER_FILE_OUTCOMES)


def _summarize_file_outcomes(
    files: DataFrame, checked_records: DataFrame, new_customers: DataFrame
) -> DataFrame:
    outcome_flags = [
        landed_csv.validate_files(files).selectExpr(
            "file_id", "status != 'ok' AS is_refused"
        ),
        checked_records.select("file_id", "breaks_rule"),
        new_customers.selectExpr("first_file_id AS file_id", "true AS is_new"),
    ]
    outcome_expr = "IF(bool_or(is_refused), 'refused', IF(bool_or(breaks_rule), 'rolled_back', 'committed'))"
    file_stats = (
        union_all(outcome_flags)
        .groupBy("file_id")
        .agg(
            expr(f"{outcome_expr} AS outcome"),
            expr("count(is_new) AS inserted"),
            expr("count(breaks_rule) AS kept"),
        )
    )
    return file_stats.selectExpr(
        "file_id",
        "outcome",
        "inserted",
        "IF(outcome = 'committed', kept - inserted, 0) AS updated",
    )
