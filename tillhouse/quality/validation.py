"""Post-load validation of the warehouse against caller-supplied row counts and totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import TOLERANCE, money_sum_sql
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.plans.star import RawStar
from tillhouse.plans.tables import CORE_DIMENSIONS, DIM_REVIEW, FACT, REQUIRED_KEYS
from tillhouse.quality.reports import text_table, write_report
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.store import Snapshot

# Maps each control total to its (fact table, raw order items) amount expressions.
TOTALS = {
    "product_revenue": ("product_revenue", "price"),
    "freight_value": ("freight_value", "freight_value"),
    "total_revenue": ("total_item_value", "price + freight_value"),
}

# Metrics that must be non-null in a usable warehouse, keyed by table.
METRICS = {
    FACT.name: {
        "late_delivery_count": "count_if(is_late)",
        "late_delivery_rate": "try_divide(count_if(is_late), count(1))",
        "average_delivery_days": "avg(delivery_days)",
        "average_delay_days": "avg(delay_days)",
    },
    DIM_REVIEW.name: {"average_review_score": "avg(review_score)"},
}


class Expectations(NamedTuple):
    """Expected row counts by table name and amounts by `TOTALS` key. Omitted entries are not checked."""

    row_counts: Mapping[str, int]
    totals: Mapping[str, Decimal]


class CheckResult(NamedTuple):
    section: str
    check_name: str
    expected: Decimal | int | None
    actual: Decimal | float | None
    passed: bool


def derive_expectations(exports: Exports) -> Expectations:
    """Derive expected counts and totals assuming clean exports: one row per dimension key and one fact row per item."""

    def count_distinct_keys(table: str, column: str) -> DataFrame:
        return exports[table].selectExpr(f"count(DISTINCT {column}) AS rows")

    sum_exprs = [
        money_sum_sql(raw_expr, name) for name, (_, raw_expr) in TOTALS.items()
    ]
    source_metrics = _collect_first_rows(
        exports.spark,
        {
            "dim_date": RawStar(exports)
            .table("dim_date")
            .selectExpr("count(1) AS rows"),
            "dim_geolocation": count_distinct_keys(
                "raw_geolocation", "geolocation_zip_code_prefix"
            ),
            "dim_customer": count_distinct_keys("raw_customers", "customer_id"),
            "dim_product": count_distinct_keys("raw_products", "product_id"),
            "dim_seller": count_distinct_keys("raw_sellers", "seller_id"),
            "dim_payment_summary": count_distinct_keys("raw_orders", "order_id"),
            "dim_review": count_distinct_keys("raw_order_reviews", "order_id"),
            FACT.name: exports["raw_order_items"].selectExpr(
                "count(1) AS rows", *sum_exprs
            ),
        },
    )
    row_counts = {table: row["rows"] for table, row in source_metrics.items()}
    return Expectations(
        row_counts, {name: source_metrics[FACT.name][name] for name in TOTALS}
    )


def validate(snapshot: Snapshot, expected: Expectations) -> list[CheckResult]:
    """Run all checks with one scan per table. The last result holds the overall status and failure count."""
    table_metrics = _collect_table_metrics(snapshot)
    fact_metrics = table_metrics[FACT.name]
    checks = [
        CheckResult(
            "row_count",
            table,
            count,
            table_metrics[table]["rows"],
            table_metrics[table]["rows"] == count,
        )
        for table, count in expected.row_counts.items()
    ]
    checks += [
        CheckResult(
            "total",
            name,
            amount,
            fact_metrics[name],
            abs(fact_metrics[name] - Decimal(str(amount))) <= TOLERANCE,
        )
        for name, amount in expected.totals.items()
    ]
    checks += [
        CheckResult("required_key", key, 0, fact_metrics[key], fact_metrics[key] == 0)
        for key in REQUIRED_KEYS
    ]
    checks += [
        CheckResult("optional_key", key, None, fact_metrics[key], True)
        for key in FACT.foreign_keys
        if key not in REQUIRED_KEYS
    ]
    checks += [
        CheckResult(
            "metric",
            name,
            None,
            table_metrics[table][name],
            table_metrics[table][name] is not None,
        )
        for table, metrics in METRICS.items()
        for name in metrics
    ]
    failure_count = sum(not check.passed for check in checks)
    return [
        *checks,
        CheckResult("overall", "failures", 0, failure_count, failure_count == 0),
    ]


def validate_and_report(
    snapshot: Snapshot, expected: Expectations
) -> list[CheckResult]:
    """Validate the snapshot and write a PASS/FAIL report without modifying any table."""
    checks = validate(snapshot, expected)
    rows = [("PASS" if check.passed else "FAIL", *check[:-1]) for check in checks]
    title = f"# Validation of commit {snapshot.version}: {rows[-1][0]}"
    write_report(
        snapshot.warehouse,
        "validation",
        [title, "", *text_table(("result", *CheckResult._fields[:-1]), rows)],
    )
    return checks


def checks_to_dataframe(
    spark: SparkSession, checks: Sequence[CheckResult]
) -> DataFrame:
    def to_float(value: Decimal | float | None) -> float | None:
        return None if value is None else float(value)

    rows = [
        check._replace(expected=to_float(check.expected), actual=to_float(check.actual))
        for check in checks
    ]
    return create_small_dataframe(
        spark,
        rows,
        "section string, check_name string, expected double, actual double, passed boolean",
    )


def _collect_table_metrics(snapshot: Snapshot) -> dict[str, dict]:
    aggregates = {
        table.name: ["count(1) AS rows"] for table in (FACT, *CORE_DIMENSIONS)
    }
    aggregates[FACT.name] += [
        money_sum_sql(fact_expr, name) for name, (fact_expr, _) in TOTALS.items()
    ]
    aggregates[FACT.name] += [
        f"count_if({key} IS NULL) AS {key}" for key in FACT.foreign_keys
    ]
    for table, metrics in METRICS.items():
        aggregates[table] += [f"{expr} AS {name}" for name, expr in metrics.items()]
    return _collect_first_rows(
        snapshot.spark,
        {
            name: snapshot.read(name).selectExpr(*exprs)
            for name, exprs in aggregates.items()
        },
    )


def _collect_first_rows(
    spark: SparkSession, dfs: Mapping[str, DataFrame]
) -> dict[str, dict]:
    return dict(
        zip(dfs, map_concurrently(spark, lambda df: df.first().asDict(), dfs.values()))
    )
