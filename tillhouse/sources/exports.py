"""Read a directory of marketplace exports stored as Parquet tables or as CSV and JSON files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from threading import RLock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from tillhouse.files import HadoopFolder
from tillhouse.functions.parsing import parse_leniently
from tillhouse.session import (
    map_concurrently,
    create_scratch_dir,
    split_skewed_joins,
    stored,
)
from tillhouse.sources import landed_csv
from tillhouse.sources.csv_scan import CsvFiles
from tillhouse.sources.feeds import read_feed_files
from tillhouse.sources.schemas import INPUT_SCHEMAS, LINE_NO, RAW_SCHEMAS

_TEXT_FORMATS = {**dict.fromkeys(RAW_SCHEMAS, "csv"), "intelligence_feeds": "json"}


class InputError(ValueError):
    """Raised when an export is missing or lacks required columns."""


class Exports:
    """Typed DataFrames for the inputs in a directory, accessed by name: `exports["raw_orders"]`.

    Each input is read from the file or directory `<name>.parquet`, falling back to `<name>.csv` for raw tables and
    `intelligence_feeds.json` for feeds. `file_names` overrides the file name for individual inputs. CSV values are
    parsed with `parse_leniently`.

    Columns missing from a Parquet table are read as null, so loads call `verify` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_names: Mapping[str, str] | None = None,
    ):
        split_skewed_joins(spark)
        self.spark = spark
        self.folder = HadoopFolder(spark, location)
        self._file_names = dict(file_names or {})
        self._frames: dict[str, DataFrame] = {}
        self._csv_files: dict[str, CsvFiles] = {}
        self._staged: dict[str, str] = {}
        self._verified: set[str] = set()
        self._locks = {name: RLock() for name in INPUT_SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._frames:
                self._frames[name] = self._read(name)
            return self._frames[name]

    def with_unreadable(self, name: str) -> DataFrame:
        """Read a raw table with an `unreadable` array of the columns that failed to parse (null for non-CSV data)."""
        schema = f"{INPUT_SCHEMAS[name].toDDL()}, unreadable array<string>"
        return self.spark.read.schema(schema).parquet(self._table(name))

    def path(self, name: str) -> str:
        """Return the path to an input's file or directory."""
        return self.folder.path(self._file_name(name))

    def format(self, name: str) -> str:
        """Return an input's format: 'parquet', 'csv' or 'json'. Text files may be compressed, e.g. `orders.csv.gz`."""
        extensions = self._file_name(name).lower().split(".")[1:]
        return (
            _TEXT_FORMATS[name] if _TEXT_FORMATS.get(name) in extensions else "parquet"
        )

    def verify(self, names: Iterable[str]) -> None:
        """Validate inputs before any table is built, raising `InputError` with every missing input and column."""
        unverified = [name for name in names if name not in self._verified]
        _raise_input_errors(map_concurrently(self.spark, self._problem, unverified))
        self._verified.update(unverified)

    def _file_name(self, name: str) -> str:
        default_names = [
            f"{name}.{extension}"
            for extension in ("parquet", _TEXT_FORMATS.get(name))
            if extension
        ]
        candidates = (
            [self._file_names[name]] if name in self._file_names else default_names
        )
        for candidate in candidates:
            if self.folder.exists(candidate):
                return candidate
        raise InputError(
            f"{name} is missing: {self.folder.location} has no {' or '.join(candidates)}"
        )

    def _problem(self, name: str) -> str | None:
        try:
            path = self.path(name)
            file_format = self.format(name)
        except InputError as error:
            return str(error)
        if file_format == "json":
            return None
        if file_format == "csv":
            return _missing_columns_message(name, self._csv(name).absent_columns())
        actual_columns = self.spark.read.parquet(path).columns
        return _missing_columns_message(
            name,
            [col for col in INPUT_SCHEMAS[name].names if col not in actual_columns],
        )

    def _csv(self, name: str) -> CsvFiles:
        with self._locks[name]:
            if name not in self._csv_files:
                self._csv_files[name] = CsvFiles(
                    self.spark, self.path(name), name.removeprefix("raw_")
                )
            return self._csv_files[name]

    def _table(self, name: str) -> str:
        """Return an input's Parquet path. A load reads each export several times, so CSV is parsed once and staged."""
        if self.format(name) != "csv":
            return self.path(name)
        with self._locks[name]:
            if name not in self._staged:
                _raise_input_errors([self._problem(name)])
                self._staged[name] = _stage_records(
                    self._csv(name).records(),
                    name,
                    create_scratch_dir(self.spark, "staging"),
                )
            return self._staged[name]

    def _read(self, name: str) -> DataFrame:
        if self.format(name) == "json":
            return read_feed_files(self.spark, self.path(name))
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._table(name))


def unpack_export(files: DataFrame, output_dir: str | None = None) -> Exports:
    """Convert a full export from a table of CSV files (`file_id`, `dataset`, `content`) into nine typed tables.

    All records are kept, in `file_id` order. A missing dataset or column raises before any table is written, and
    unknown datasets are ignored. If `output_dir` is omitted, the tables are kept until the application exits.
    """
    spark = files.sparkSession
    file_numbers = files.select("file_id").withColumn(
        "file_no", row_number().over(Window.orderBy("file_id"))
    )
    parsed = stored(
        landed_csv.parse_files(
            files.join(stored(file_numbers, "files"), "file_id")
        ).drop("content"),
        "files",
    )
    missing = landed_csv.absent_columns(parsed)
    _raise_input_errors(
        (
            _missing_columns_message(name, missing[name])
            if name in missing
            else f"{name} is missing"
        )
        for name in landed_csv.DATASETS
    )
    output_dir = output_dir or create_scratch_dir(spark, "export")

    def stage_dataset(dataset: str) -> None:
        records = landed_csv.explode_data_records(
            parsed.filter(F.col("dataset") == dataset), "file_no"
        )
        _stage_records(
            records.withColumn(LINE_NO, expr(f"file_no * {1 << 32} + record_no")),
            f"raw_{dataset}",
            output_dir,
        )

    map_concurrently(spark, stage_dataset, landed_csv.DATASETS)
    return Exports(spark, output_dir)


def _stage_records(records: DataFrame, name: str, output_dir: str) -> str:
    typed = landed_csv.add_typed_columns(
        records, name.removeprefix("raw_"), parse_leniently
    )
    path = f"{output_dir}/{name}.parquet"
    typed.select(*RAW_SCHEMAS[name].names, "unreadable").write.parquet(
        path, compression="zstd"
    )
    return path


def _missing_columns_message(name: str, columns: list[str]) -> str | None:
    return f"{name} lacks the columns {', '.join(columns)}" if columns else None


def _raise_input_errors(errors: Iterable[str | None]) -> None:
    if message := "; ".join(filter(None, errors)):
        raise InputError(message)
