"""Parse CSV files stored as rows of a landing table: `file_id`, `dataset`, `received_at` and the full `content`.

Each file has its own header, so columns are resolved by name per file and a malformed file doesn't affect the others.
Fields are delimited by commas and records by LF or CRLF. Double-quoted fields may contain both delimiters, as well as
quotes escaped by doubling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    contains,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    startswith,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType

from tillhouse.functions.parsing import null_if_missing, parse
from tillhouse.operators.frames import sql_literal
from tillhouse.sources.schemas import ORDER_TIMESTAMPS, RAW_SCHEMAS, business_fields

DATASETS = {table.removeprefix("raw_"): business_fields(table) for table in RAW_SCHEMAS}

# All repetition uses possessive quantifiers, so matching takes linear time and constant stack space for any file size.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
_BYTE_ORDER_MARK = "\ufeff"


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's `status` ('ok', 'unknown_dataset' or 'missing_columns'), `missing_columns` and `record_count`."""
    return parse_files(files).selectExpr(
        *files.columns,
        "CASE WHEN required IS NULL THEN 'unknown_dataset' WHEN size(absent) > 0 THEN 'missing_columns' ELSE 'ok' END"
        " AS status",
        "nullif(array_join(absent, ', '), '') AS missing_columns",
        "IF(size(absent) = 0, size(records) - 1L, NULL) AS record_count",
    )


def read_records(files: DataFrame, dataset: str) -> DataFrame:
    """Read typed records from a dataset's valid files, with `file_id`, `received_at` and a 1-based `record_no`."""
    records = explode_data_records(
        parse_files(files.filter(f"dataset = {sql_literal(dataset)}")), "received_at"
    )
    columns = [field.name for field in DATASETS[dataset]]
    return add_typed_columns(records, dataset, parse).select(
        "file_id", "received_at", "record_no", *columns, "unreadable"
    )


def explode_data_records(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid files from `parse_files` into one row per data `record`, with its `record_no` and `places`."""
    columns = ["file_id", *extra_columns, "places"]
    # With a non-outer explode, Spark would infer a filter on the records and parse each file again to evaluate it.
    records = files.selectExpr(
        *columns,
        "posexplode_outer(IF(size(absent) = 0, records, NULL)) AS (record_no, record)",
    )
    # A single task extracts each file's records. Repartition to parallelize the costlier field splitting and casting.
    repartitioned = records.filter("record_no > 0").repartition("file_id", "record_no")
    return repartitioned.withColumn("record_no", col("record_no").cast("long"))


def add_typed_columns(
    records: DataFrame, dataset: str, parser: Callable[[str, DataType], Column]
) -> DataFrame:
    """Add a dataset's typed columns. `unreadable` lists the columns whose values were present but failed to parse."""
    fields = DATASETS[dataset]
    raw_df = records.withColumn("values", _split_record(col("record"))).withColumns(
        {
            f"{field.name}_text": null_if_missing(f"get(values, places[{i}])")
            for i, field in enumerate(fields)
        }
    )
    typed_df = raw_df.withColumns(
        {field.name: parser(f"{field.name}_text", field.dataType) for field in fields}
    )
    columns = [field.name for field in fields]
    failure_exprs = ", ".join(
        f"IF({name}_text IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in columns
    )
    return typed_df.selectExpr(
        "*", f"array_compact(array({failure_exprs})) AS unreadable"
    )


def read_orders(files: DataFrame) -> DataFrame:
    """Read order records, each with a count of the timestamps that failed to parse."""
    bad_timestamps = (
        f"size(array_intersect(unreadable, array{ORDER_TIMESTAMPS})) AS bad_timestamps"
    )
    return read_records(files, "orders").selectExpr(
        "* EXCEPT (received_at, unreadable)", bad_timestamps
    )


def read_order_items(files: DataFrame) -> DataFrame:
    """Read order item records. Amounts are rounded to cents before being summed into `total_item_value`."""
    total = "price + freight_value AS total_item_value"
    return read_records(files, "order_items").selectExpr(
        "* EXCEPT (received_at, unreadable)", total
    )


def read_reviews(files: DataFrame) -> DataFrame:
    """Read review records. Comments are preserved verbatim, including whitespace and line breaks."""
    return read_records(files, "order_reviews").drop("received_at", "unreadable")


def parse_files(files: DataFrame) -> DataFrame:
    """Split each file into `records` and parse the first one as the header with `add_header_columns`."""
    text = expr(
        f"IF(startswith(content, '{_BYTE_ORDER_MARK}'), substring(content, 2), coalesce(content, ''))"
    )
    with_records = files.withColumn(
        "records", regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    )
    return add_header_columns(
        with_records, col("dataset"), regexp_extract(text, _RECORD_PATTERN, 0)
    )


def add_header_columns(
    files: DataFrame, dataset: Column, first_record: Column
) -> DataFrame:
    """Add the parsed `header`, the `required` columns, their indexes (`places`) and any that are missing (`absent`)."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array{tuple(field.name for field in fields)}"
        for name, fields in DATASETS.items()
    )
    return (
        files.withColumns({"dataset": dataset, "first_record": first_record})
        .withColumn("required", expr(f"CASE dataset {when_clauses} END"))
        .withColumn("header", _split_record(col("first_record")))
        .withColumn("absent", array_except("required", "header"))
        .withColumn(
            "places",
            expr("transform(required, name -> int(array_position(header, name)) - 1)"),
        )
    )


def absent_columns(files: DataFrame) -> dict[str, list[str]]:
    """Map each known dataset in `files` to the required columns missing from any of its files."""
    missing = (
        files.filter("required IS NOT NULL")
        .selectExpr("dataset", "explode_outer(absent)")
        .distinct()
        .collect()
    )
    return {
        name: [field.name for field in DATASETS[name] if (name, field.name) in missing]
        for name, _ in missing
    }


def _split_record(record: Column) -> Column:
    """Split a record into unquoted values. Most records have no quotes and take the fast path of a plain split."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(contains(record, lit('"')), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    return when(startswith(field, lit('"')), unquoted).otherwise(field)
