"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, and nothing is overwritten or deleted. A small versioned JSON commit
record lists the directories that make up each table, and a load becomes visible when its record is created. Readers
never see a run that fails before its commit, and they keep a consistent snapshot while another load is in progress.

    <root>/_commits/0000000007.json
    <root>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet

Each batch is written as a separate layer, whose rows supersede older rows with the same key (merge-on-read). Layers
are compacted into the preceding layer as they approach its size, which keeps layer counts and write amplification low.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from threading import RLock
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, isnull, lit
from pyspark.sql.types import StructType

from tillhouse.files import HadoopFolder
from tillhouse.operators.joins import fits_broadcast
from tillhouse.session import create_scratch_dir, split_skewed_joins, stored, workspace
from tillhouse.sources import published

# Compact newer layers into the preceding layer when it has at most this many times their combined row count.
COMPACTION_RATIO = 4

# Compaction weight for rows in a published table's replacing layers, since every query must anti-join against them.
PUBLISHED_WEIGHT = 4

# Rebalance into fewer files during compaction if the average row count per file is below this threshold.
LEAST_FILE_ROWS = 10_000


class MissingTableError(LookupError):
    """Raised when reading a table that has not been loaded yet."""


class ConcurrentLoadError(RuntimeError):
    """Raised when another load commits first. The failed load has no visible changes and is safe to retry."""


class Layer(NamedTuple):
    """The output of one write. IDs increase over time. `replaces` is true if any of its keys exist in older layers."""

    write: str
    rows: int
    replaces: bool


class StoredTable(NamedTuple):
    """Table metadata in a commit record. The `rows` count excludes superseded rows."""

    fields: list[dict]
    partition_by: list[str]
    key: list[str]
    layers: list[Layer]
    rows: int

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.fields}).toNullable()


class Snapshot:
    """The tables and job progress markers as of a given commit."""

    def __init__(self, warehouse: Warehouse, version: int):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        record = (
            json.loads(warehouse.folder.read_text(_commit_record_path(version)))
            if version
            else {}
        )
        self.tables = {
            name: StoredTable(
                **metadata | {"layers": [Layer(*layer) for layer in metadata["layers"]]}
            )
            for name, metadata in record.get("tables", {}).items()
        }
        self.progress: dict[str, Any] = record.get("progress", {})

    def has(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        """Read a table. Supports predicate pushdown and column pruning in the Parquet scan."""
        if not self.has(table):
            raise MissingTableError(
                f"{table} hasn't been loaded into {self.warehouse.folder.location}."
            )
        return self._newest_rows(table, self.tables[table].layers)

    def partitions(self, table: str, layers: Sequence[Layer] = ()) -> list[str]:
        """Return the values of a table's single partition column as strings, parsed from directory names.

        Some of these partitions may no longer contain any current rows.
        """
        (column,) = self.tables[table].partition_by
        patterns = (
            f"{table}/write={layer.write}/{column}=*"
            for layer in layers or self.tables[table].layers
        )
        dir_names = {
            name
            for pattern in patterns
            for name in self.warehouse.folder.names(pattern)
        }
        return sorted(unquote(name.removeprefix(f"{column}=")) for name in dir_names)

    def record(self) -> str:
        tables = {name: metadata._asdict() for name, metadata in self.tables.items()}
        return json.dumps({"tables": tables, "progress": self.progress})

    def _scan(self, table: str, layers: Sequence[Layer]) -> DataFrame:
        base_path = self.warehouse.folder.path(table)
        reader = self.spark.read.schema(
            self.tables[table].schema.add("write", "string")
        ).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/write={layer.write}" for layer in layers))

    def _newest_rows(self, table: str, layers: Sequence[Layer]) -> DataFrame:
        df = self._scan(table, layers).alias("stored")
        key = self.tables[table].key
        if replacing_layers := [layer for layer in layers[1:] if layer.replaces]:
            newer_keys_df = (
                self._scan(table, replacing_layers).select(*key, "write").alias("newer")
            )
            df = df.join(
                newer_keys_df,
                F.expr(published.replaced_row_condition(key)),
                "left_anti",
            )
        return df.drop("write")


class Transaction(Snapshot):
    """Changes visible only to the writer until commit. Different tables may be written from different threads."""

    def __init__(self, warehouse: Warehouse, version: int):
        super().__init__(warehouse, version)
        self._writes = count()

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        observe: Mapping[str, str] | None = None,
    ) -> dict[str, Any]:
        """Overwrite the table with `rows`.

        Returns metrics observed during the write: the `rows` count and the SQL aggregates named in `observe`. Columns
        prefixed with an underscore are available to these metrics but are not stored.
        """
        layer, fields, metrics = self._write_layer(
            table, rows, partition_by, observe or {}
        )
        self.tables[table] = StoredTable(
            fields, list(partition_by), [], [layer], layer.rows
        )
        return metrics

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        observe: Mapping[str, str] | None = None,
        key: Sequence[str] = (),
        replaces: str = "false",
    ) -> dict[str, Any]:
        """Append rows to a table, creating it if it does not exist. Otherwise behaves like `write`.

        `replaces` is a SQL predicate that must match exactly the rows whose `key` already exists in the table.
        """
        metric_exprs = {"replaced": f"count_if({replaces})", **(observe or {})}
        layer, fields, metrics = self._write_layer(
            table, rows, partition_by, metric_exprs
        )
        existing = self.tables.get(table)
        if existing is None or metrics["replaced"] == existing.rows:
            self.tables[table] = StoredTable(
                fields, list(partition_by), list(key), [layer], layer.rows
            )
        elif layer.rows:
            self.tables[table] = existing._replace(
                fields=list(
                    {
                        field["name"]: field for field in (*existing.fields, *fields)
                    }.values()
                ),
                key=list(key) or existing.key,
                layers=[
                    *existing.layers,
                    layer._replace(replaces=metrics["replaced"] > 0),
                ],
                rows=existing.rows + layer.rows - metrics["replaced"],
            )
            weight = (
                PUBLISHED_WEIGHT
                if metrics["replaced"] and published.is_published(self, table)
                else 1
            )
            if (
                start_index := _find_compaction_start(self.tables[table].layers, weight)
            ) is not None:
                self._fold(table, start_index)
        return metrics

    def compact(self, table: str, start_index: int = 0) -> None:
        """Compact the layers from `start_index` onward into one layer with rebalanced files. The data is unchanged."""
        self._fold(table, start_index, regroup=True)

    def _fold(self, table: str, start_index: int, regroup: bool = False) -> None:
        """Compact layers into one. Rebalance only if `regroup` is set or the input files are small."""
        metadata = self.tables[table]
        retained = metadata.layers[:start_index]
        inputs = metadata.layers[start_index:]
        regroup |= sum(layer.rows for layer in inputs) < LEAST_FILE_ROWS * len(
            self._scan(table, inputs).inputFiles()
        )
        with workspace(self.spark, "fold") as folder:
            df = self._surviving_rows(table, inputs, folder)
            df = df.hint("rebalance", *metadata.partition_by) if regroup else df
            layer, _, _ = self._write_layer(table, df, metadata.partition_by, {})
        replaces = bool(retained) and any(layer.replaces for layer in inputs)
        self.tables[table] = metadata._replace(
            layers=[*retained, layer._replace(replaces=replaces)]
        )

    def _surviving_rows(
        self, table: str, layers: Sequence[Layer], folder: str
    ) -> DataFrame:
        """Return the same rows as `_newest_rows`, optimized for reading all columns.

        Superseded rows are first identified from their keys alone. Full rows are shuffled only if those keys are too
        large to broadcast, and then only in the affected partitions.
        """
        metadata = self.tables[table]
        df = self._scan(table, layers)
        if not (replacing_layers := [layer for layer in layers[1:] if layer.replaces]):
            return df.drop("write")
        join_keys = [*metadata.key, "write"]
        newer_df = self._scan(table, replacing_layers).select(*join_keys).alias("newer")
        stale_df = df.alias("stored").join(
            newer_df,
            F.expr(published.replaced_row_condition(metadata.key)),
            "left_semi",
        )
        stale_df = stale_df.filter(col("write") < replacing_layers[-1].write)
        stale_df = stored(
            stale_df.select(*dict.fromkeys(join_keys + metadata.partition_by)),
            "hidden",
            folder,
        )
        if fits_broadcast(stale_keys_df := stale_df.select(*join_keys)):
            return df.join(broadcast(stale_keys_df), join_keys, "left_anti").select(
                *metadata.schema.names
            )
        is_affected = lit(True)
        for column in metadata.partition_by:
            is_affected &= isnull(column) | col(column).isin(
                stale_df.select(collect_set(column)).first()[0]
            )
        affected_df = df.filter(is_affected).join(stale_keys_df, join_keys, "left_anti")
        if metadata.partition_by:
            affected_df = affected_df.hint("rebalance", *metadata.partition_by)
        return df.filter(~is_affected).unionByName(affected_df).drop("write")

    def _write_layer(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        observe: Mapping[str, str],
    ) -> tuple[Layer, list[dict], dict[str, Any]]:
        observation = Observation()
        metric_exprs = {"rows": "count(1)", **observe}
        rows = rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
        )
        rows = rows.drop(*(column for column in rows.columns if column.startswith("_")))
        write_id = (
            f"{self.version + 1:010d}-{next(self._writes):06d}-{uuid.uuid4().hex[:12]}"
        )
        path = self.warehouse.folder.path(f"{table}/write={write_id}")
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        metrics = observation.get
        return (
            Layer(write_id, metrics["rows"], False),
            rows.schema.jsonValue()["fields"],
            metrics,
        )


class Warehouse:
    """A directory of tables that supports one writer at a time and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, location: str):
        split_skewed_joins(spark)
        self.spark = spark
        self.folder = HadoopFolder(spark, location)
        self._known_version = 0
        self._turn = RLock()

    def version(self) -> int:
        """Return the latest commit version, or 0 if none. Versions are contiguous, so no file listing is needed."""
        last, step = self._known_version, 1
        while step:
            last, step = (
                (last + step, step * 2)
                if self.folder.exists(_commit_record_path(last + step))
                else (last, step // 2)
            )
        self._known_version = last
        return last

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        return Snapshot(self, self.version() if version is None else version)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self, commits_kept: int = 1) -> list[str]:
        """List directories of superseded data and failed loads that the last `commits_kept` commits do not reference.

        Deleting them is left to the warehouse owner. Directories that a running load may be writing are excluded.
        """
        latest_version = self.version()
        retained_versions = range(latest_version, 0, -1)[: max(commits_kept, 1)]
        entries = [
            entry
            for version in retained_versions
            for entry in self.snapshot(version).tables.items()
        ]
        referenced_dirs = {
            (table, f"write={layer.write}")
            for table, metadata in entries
            for layer in metadata.layers
        }
        return [
            self.folder.path(f"{table}/{name}")
            for table in sorted({table for table, _ in referenced_dirs})
            for name in self.folder.names(f"{table}/write=*")
            if (table, name) not in referenced_dirs
            and name < f"write={latest_version + 1:010d}"
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes on exit. Nothing is committed if it raises or makes no changes.

        Transactions are serialized across threads that share this instance, such as concurrent streams.
        """
        with self._turn:
            txn = Transaction(self, self.version())
            initial_record = txn.record()
            yield txn
            if txn.record() != initial_record:
                self._commit(txn)

    def _commit(self, txn: Transaction) -> None:
        try:
            self.folder.create_text(_commit_record_path(txn.version + 1), txn.record())
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.folder.location} changed during this load."
            ) from error
        published.follow(txn)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse in the cluster's shared directory. It lasts until the application exits."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def _commit_record_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _find_compaction_start(
    layers: Sequence[Layer], replacing_weight: int
) -> int | None:
    weighted_sizes = [
        layer.rows * (replacing_weight if layer.replaces else 1) for layer in layers
    ]
    for index, layer in enumerate(layers[:-1]):
        if layer.rows <= COMPACTION_RATIO * sum(weighted_sizes[index + 1 :]):
            return index
    return None
