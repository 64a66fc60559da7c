"""Golden queries: saved business queries run as a smoke test suite against the published views."""

from __future__ import annotations

import json
import time
import tomllib
from collections.abc import Sequence
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.frames import create_small_dataframe
from tillhouse.quality.reports import text_table, write_report
from tillhouse.serving.adhoc import RejectedStatementError, select
from tillhouse.serving.catalog import publish
from tillhouse.sources.store import Warehouse


class GoldenQuery(NamedTuple):
    id: str
    business_question: str
    sql: str


class QueryOutcome(NamedTuple):
    query_id: str
    status: str
    row_count: int
    seconds: float
    message: str


def read_suite(path: str | None = None) -> list[GoldenQuery]:
    """Load golden queries from a TOML, JSON or YAML file, defaulting to the nine built-in ones. YAML requires PyYAML.

    The file must contain a `golden_queries` list whose entries have `id`, `business_question` and `expected_sql` keys.
    """
    suite_file = Path(path) if path else files(__package__) / "standing_questions.toml"
    text = suite_file.read_text(encoding="utf-8")
    if suite_file.name.endswith((".yml", ".yaml")):
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                f"Install PyYAML to read {suite_file}, or save it as TOML or JSON."
            ) from error
        document = yaml.safe_load(text)
    else:
        document = (
            json.loads(text)
            if suite_file.name.endswith(".json")
            else tomllib.loads(text)
        )
    entries = (document or {}).get("golden_queries")
    if not entries:
        raise ValueError(f"{suite_file} holds no questions.")
    return [
        GoldenQuery(
            str(entry["id"]),
            entry.get("business_question", ""),
            entry.get("expected_sql", ""),
        )
        for entry in entries
    ]


def run_suite(warehouse: Warehouse, queries: Sequence[GoldenQuery]) -> DataFrame:
    """Run the queries sequentially against the published views, write a report, and return one outcome per query."""
    publish(warehouse)
    outcomes = [run_golden_query(warehouse.spark, query) for query in queries]
    passed_count = sum(outcome.status == "PASS" for outcome in outcomes)
    total_seconds = sum(outcome.seconds for outcome in outcomes)
    rows = [
        (*outcome, query.business_question) for outcome, query in zip(outcomes, queries)
    ]
    title = f"# Saved questions: {passed_count} passed and {len(outcomes) - passed_count} failed in {total_seconds:.3f} s"
    write_report(
        warehouse,
        "questions",
        [title, "", *text_table((*QueryOutcome._fields, "question"), rows)],
    )
    return create_small_dataframe(
        warehouse.spark,
        outcomes,
        "query_id string, status string, row_count bigint, seconds double, message string",
    )


def run_golden_query(spark: SparkSession, query: GoldenQuery) -> QueryOutcome:
    """Fully evaluate the query without collecting its result. Query errors are returned as a FAIL outcome, not raised."""
    start_time = time.perf_counter()
    try:
        observation = Observation()
        result_df = select(spark, query.sql, max_rows=None).observe(
            observation, expr("count(1) AS rows")
        )
        result_df.write.format("noop").mode("append").save()
        status, row_count, message = "PASS", observation.get["rows"], "Ran to its end."
    except (RejectedStatementError, PySparkException, Py4JJavaError) as error:
        status, row_count, message = "FAIL", 0, str(error).strip()
    return QueryOutcome(
        query.id, status, row_count, round(time.perf_counter() - start_time, 4), message
    )
