"""Parallel reader for CSV files of any size with per-file headers, using the same parsing rules as `landed_csv`.

Spark's CSV source either breaks records at quoted newlines or reads each file in a single task, and it expects the same
header in every file. This module reads input splits as text lines instead. Whether a line ends inside quotes depends
only on its text and initial quote state, so each split is evaluated for both initial states. The actual state is then
resolved from one summary row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    expr,
    lag,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from tillhouse.session import stored
from tillhouse.sources import landed_csv
from tillhouse.sources.schemas import LINE_NO

# Line numbers pack the split number into the high bits and the row's position within its task into the low bits.
_POSITION_BITS = 33


class CsvFiles:
    """Reader for one dataset's CSV file or directory. Each file has its own header and may be compressed."""

    def __init__(self, spark: SparkSession, path: str, dataset: str):
        self._dataset = dataset
        self._records = _records(_lines(spark, path))
        headers = self._records.groupBy("file").agg(
            F.min(struct(LINE_NO, "record")).alias("first")
        )
        headers = headers.select(
            "file", col(f"first.{LINE_NO}").alias("header_no"), "first.record"
        )
        self._headers = stored(
            landed_csv.add_header_columns(headers, lit(dataset), col("record")),
            "headers",
        )

    def absent_columns(self) -> list[str]:
        return landed_csv.absent_columns(self._headers).get(self._dataset, [])

    def records(self) -> DataFrame:
        """Return the data records with their field indexes (`places`).

        Line numbers increase by file name and then position, but are not consecutive.
        """
        headers = self._headers.select("file", "header_no", "places")
        return self._records.join(headers, "file").filter(f"{LINE_NO} > header_no")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines, flagging those that end in quotes when starting outside (`if_out`) or inside (`if_in`)."""
    text = col("value")
    has_quote = contains("value", lit('"'))
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        expr(f"monotonically_increasing_id() & {(1 << _POSITION_BITS) - 1} AS place"),
        text.alias("text"),
        (has_quote & text.rlike(landed_csv.UNCLOSED_QUOTE_PATTERN)).alias("if_out"),
        (
            ~has_quote | concat(lit('"'), text).rlike(landed_csv.UNCLOSED_QUOTE_PATTERN)
        ).alias("if_in"),
    )
    lines = stored(lines, "lines")
    splits = lines.select("file", "start").distinct()
    splits = stored(
        splits.withColumn("split", row_number().over(Window.orderBy("file", "start"))),
        "splits",
    )
    return lines.join(splits, ["file", "start"]).withColumn(
        LINE_NO, expr(f"split * {1 << _POSITION_BITS} + place")
    )


def _records(lines: DataFrame) -> DataFrame:
    """Return the non-empty records. If no line has an unclosed quote, each line is a record and no shuffle is needed."""
    records = (
        lines
        if lines.filter("if_out").isEmpty()
        else stored(_merge_multiline_records(lines), "records")
    )
    records = records.select(
        "file", LINE_NO, regexp_replace("text", r"\r\z", "").alias("record")
    )
    return records.filter("record != ''")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records by grouping on the preceding record boundary."""
    split_window = Window.partitionBy("split").orderBy(LINE_NO)
    file_window = Window.partitionBy("file").orderBy("split")
    preceding = Window.unboundedPreceding, -1
    record_ends = {
        state: F.max(when(~col(f"from_{state}"), col(LINE_NO)))
        for state in ("out", "in")
    }
    prev_ends = {
        f"end_{state}": end.over(split_window.rowsBetween(*preceding))
        for state, end in record_ends.items()
    }
    lines = stored(
        _with_quote_state(lines, split_window).withColumns(prev_ends), "lines"
    )

    splits = lines.groupBy("file", "split").agg(
        *(
            max_by(f"from_{state}", LINE_NO).alias(f"if_{state}")
            for state in record_ends
        ),
        *(end.alias(f"end_{state}") for state, end in record_ends.items()),
    )
    resolved_end = expr("IF(starts_inside, end_in, end_out)")
    splits = _with_quote_state(splits, file_window).withColumn(
        "starts_inside", lag("from_out", 1, False).over(file_window)
    )
    prev_split_end = F.max(resolved_end).over(file_window.rowsBetween(*preceding))
    splits = splits.select("split", "starts_inside", prev_split_end.alias("carried"))
    text = array_join(sort_array(collect_list(struct(LINE_NO, "text")))["text"], "\n")
    return (
        lines.join(stored(splits, "splits"), "split")
        .groupBy("file", coalesce(resolved_end, "carried").alias("follows"))
        .agg(F.min(LINE_NO).alias(LINE_NO), text.alias("text"))
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag rows that end inside quotes when their window starts outside (`from_out`) or inside (`from_in`) quotes.

    Each row preserves, toggles or resets the quote state, so the current state is the last reset value plus the
    number of toggles since, modulo 2.
    """
    df = df.withColumn("swaps", expr("count_if(if_out AND NOT if_in)").over(window))
    df = df.withColumn(
        "settled",
        expr("last(IF(if_out = if_in, int(if_out) + swaps, NULL), true)").over(window),
    )
    state_template = "(coalesce(settled, {}) + swaps) % 2 = 1"
    state_columns = {
        "from_out": expr(state_template.format(0)),
        "from_in": expr(state_template.format(1)),
    }
    return df.withColumns(state_columns).drop("swaps", "settled")
