"""Helpers for comparing Spark results against DuckDB."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plans.notes import JSON_FIELDS
from tillhouse.sources.schemas import INPUT_SCHEMAS

# A centroid coordinate at a rounding tie may round either way, shifting it by up to 0.1 m.
ABSOLUTE_TOLERANCES = {
    "latitude": 1.1e-6,
    "longitude": 1.1e-6,
    "average_distance_km": 1e-3,
}


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir / name}.parquet'"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path, sql: str, ordered: bool = False
) -> None:
    cursor = connect_duckdb(data_dir).execute(sql)
    columns = [column[0] for column in cursor.description]
    assert result_df.columns == columns
    assert_same_rows(columns, result_df.collect(), cursor.fetchall(), ordered)


def assert_same_rows(columns, actual, expected, ordered: bool = False) -> None:
    actual, expected = (
        [tuple(map(_normalize_value, columns, row)) for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, columns, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_value(column, value):
    return (
        json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        if column in JSON_FIELDS and value
        else value
    )


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 4) for value in row if isinstance(value, float)
    ]


def _values_match(column, found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(
            found, wanted, rel_tol=1e-10, abs_tol=ABSOLUTE_TOLERANCES.get(column, 1e-12)
        )
    return found == wanted and type(found) is type(wanted)
