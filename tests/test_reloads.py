"""Tests for parsing a subsequent full export and upserting it into an existing warehouse."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from decimal import Context, Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DecimalType, IntegralType

from tests.comparison import assert_same_rows, connect_duckdb
from tests.marketplace import frame, values
from tillhouse.functions.parsing import NULL_TOKENS
from tillhouse.jobs.full_load import reload_tables, run_load
from tillhouse.jobs.queries import reload_warehouse
from tillhouse.plans.tables import CORE_TABLES, FACT
from tillhouse.quality.raw_checks import unreadable_values, value_report
from tillhouse.sources.exports import Exports, InputError, unpack_export
from tillhouse.sources.landed_csv import DATASETS
from tillhouse.sources.schemas import RAW_SCHEMAS, TEXT, TIME
from tillhouse.specs import get_spec_sql

INTEGER_BITS = {"smallint": 15, "int": 31, "bigint": 63}


def parse_reference_value(text, data_type):
    """Parse a field as `data_type` in plain Python, raising `ValueError` if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    timestamp_pattern = r"(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?)?"
    match = re.fullmatch(
        timestamp_pattern if data_type == TIME else r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
        text.strip(" "),
        re.ASCII,
    )
    if not match:
        raise ValueError(text)
    if data_type == TIME:
        return datetime.fromisoformat(f"{match[1]} {match[2] or '00:00'}")
    number = Decimal(match[0])
    if isinstance(data_type, IntegralType):
        value = int(number)
        fits_type = (
            number == int(number)
            and abs(number) < 1 << INTEGER_BITS[data_type.simpleString()]
        )
    elif isinstance(data_type, DecimalType):
        value = number.quantize(Decimal("0.01"), context=Context(prec=999))
        fits_type = abs(value) < 10 ** (data_type.precision - 2)
    else:
        value = float(number)
        fits_type = abs(float(number)) < float("inf")
    if not fits_type:
        raise ValueError(text)
    return value


def test_unpack_export_matches_python_reference_parser(spark, data_root):
    data_dir = data_root / "sf0.01"
    raw_columns = defaultdict(list)
    for file in sorted(
        pq.read_table(data_dir / "export_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    ):
        header, *records = filter(
            None,
            csv.reader(io.StringIO(file["content"].removeprefix("\ufeff"), newline="")),
        )
        for field in DATASETS.get(file["dataset"], []):
            raw_columns[file["dataset"], field] += [
                dict(zip(header, record)).get(field.name, "") for record in records
            ]

    exports = unpack_export(Exports(spark, str(data_dir))["export_files"])
    expected = []
    for (dataset, field), raw_values in raw_columns.items():
        parsed, parse_failures = [], 0
        for text in raw_values:
            try:
                parsed.append(
                    None
                    if text in NULL_TOKENS
                    else parse_reference_value(text, field.dataType)
                )
            except ValueError:
                parsed.append(None)
                parse_failures += 1
        if field.name in ("review_comment_message", "price"):
            assert [
                value
                for _, value in values(exports[f"raw_{dataset}"], "line_no", field.name)
            ] == parsed
        non_null = [value for value in parsed if value is not None]
        total = (
            float(sum(non_null))
            if non_null and field.dataType not in (TEXT, TIME)
            else None
        )
        latest = max(non_null) if non_null and field.dataType == TIME else None
        counts = (
            len(parsed),
            len(parsed) - len(non_null) - parse_failures,
            parse_failures,
            len(set(non_null)),
        )
        expected.append((dataset, field.name, *counts, total, latest))
    report_df = value_report(exports)
    assert_same_rows(report_df.columns, report_df.collect(), expected)
    assert values(unreadable_values(exports)) == sorted(
        (f"raw_{row[0]}", row[1], row[4]) for row in expected if row[4]
    )


def test_unpack_export_allows_header_only_files_but_requires_all_datasets_and_columns(
    spark,
):
    headers = {
        name: ",".join(field.name for field in fields)
        for name, fields in DATASETS.items()
    }
    files = [
        {"dataset": name, "content": header} for name, header in headers.items()
    ] + [{"dataset": "other"}]
    report_df = value_report(unpack_export(frame(spark, "export_files", files)))
    assert (
        values(report_df.drop("dataset", "column_name"))
        == [(0, 0, 0, 0, None, None)] * 52
    )

    invalid_files = [
        *files[1:],
        {"dataset": "sellers", "content": "seller_city,seller_id"},
    ]
    message = "^orders is missing; sellers lacks the columns seller_zip_code_prefix, seller_state$"
    with pytest.raises(InputError, match=message):
        unpack_export(frame(spark, "export_files", invalid_files))


def test_reload_matches_python_reference_upsert(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    unpack_export(Exports(spark, str(data_dir))["export_files"], str(tmp_path))
    initial_conn = connect_duckdb(data_dir)
    reload_conn = duckdb.connect()
    for name in RAW_SCHEMAS:
        parquet_glob = tmp_path / f"{name}.parquet" / "*.parquet"
        reload_conn.execute(
            f"CREATE TABLE {name} AS SELECT * EXCLUDE (unreadable) FROM '{parquet_glob}'"
        )
    reload_conn.execute("DELETE FROM raw_orders WHERE order_id IS NULL")

    def fetch_rows_by_key(conn, table):
        rows = conn.sql(get_spec_sql(table.name)).to_arrow_table().to_pylist()
        return {tuple(row[column] for column in table.natural_key): row for row in rows}

    expected, merged = [], {}
    for table in CORE_TABLES:
        if table is FACT:
            for name in ("raw_customers", "raw_products", "raw_sellers"):
                reload_conn.execute(
                    f"INSERT INTO {name} SELECT * FROM '{data_dir / name}.parquet'"
                )
        old, new, entity = (
            fetch_rows_by_key(initial_conn, table),
            fetch_rows_by_key(reload_conn, table),
            table.name.removeprefix("dim_"),
        )
        for row in new.values() if entity in ("customer", "seller") else ():
            geo_row = merged["dim_geolocation"].get((row[f"{entity}_zip_code_prefix"],))
            is_match = geo_row and (geo_row["city"], geo_row["state"]) == (
                row[f"{entity}_city"],
                row[f"{entity}_state"],
            )
            row["geolocation_zip"] = geo_row["zip_code_prefix"] if is_match else None
        matched_keys, merged[table.name] = old.keys() & new.keys(), old | new
        revenue = (
            sum(row["total_item_value"] or 0 for row in (old | new).values())
            if table is FACT
            else None
        )
        counts = (
            len(new) - len(matched_keys),
            len(matched_keys),
            sum(old[key] != new[key] for key in matched_keys),
            len(old) - len(matched_keys),
        )
        expected.append((table.name, *counts, len(old | new), revenue))
    assert values(reload_warehouse(spark, str(data_dir))) == sorted(expected)
