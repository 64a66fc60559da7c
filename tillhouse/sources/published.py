"""Publish warehouse tables to the catalog as views with stable names, refreshed on every commit.

Each published table has an external table over its directory, with a partition per committed layer, and a view that
selects the layers of the latest commit. Spark resolves the view definition on every query, so readers see new commits
without a manual refresh. Publication metadata is stored in the warehouse directory, so any writer can update the views.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import suppress
from typing import TYPE_CHECKING

from tillhouse.operators.frames import sql_literal, quoted
from tillhouse.session import map_concurrently

if TYPE_CHECKING:
    from tillhouse.sources.store import Snapshot

PUBLISHED = "_published"


def replaced_row_condition(key_columns: Sequence[str]) -> str:
    """Build the SQL join condition that matches a `stored` row to a `newer` row that supersedes it."""
    key_conditions = (
        f"stored.{name} = newer.{name}" for name in map(quoted, key_columns)
    )
    return " AND ".join([*key_conditions, "stored.write < newer.write"])


def publish_tables(snapshot: Snapshot, database: str, tables: Sequence[str]) -> None:
    """Publish `tables` to a dedicated database, refreshed on every commit. List each table after those it references."""
    spark = snapshot.spark
    location = _database_location(snapshot)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} COMMENT {sql_literal(location)} LOCATION {sql_literal(location)}"
    )
    if not _owns_database(snapshot, database):
        raise ValueError(
            f"The database {database!r} exists and doesn't belong to this warehouse. Choose another name."
        )
    with suppress(FileExistsError):
        snapshot.warehouse.folder.create_text(
            f"{PUBLISHED}/{database}.txt", "\n".join(tables)
        )
    _refresh_views(snapshot, database, tables)


def follow(snapshot: Snapshot) -> None:
    """Update all published views to `snapshot`, skipping databases that aren't in this session's catalog."""
    folder = snapshot.warehouse.folder
    for name in folder.names(f"{PUBLISHED}/*.txt"):
        if _owns_database(snapshot, database := name.removesuffix(".txt")):
            _refresh_views(
                snapshot, database, folder.read_text(f"{PUBLISHED}/{name}").split()
            )


def is_published(snapshot: Snapshot, table: str) -> bool:
    """Return whether a table has been published to any catalog."""
    folder = snapshot.warehouse.folder
    return any(
        table in folder.read_text(f"{PUBLISHED}/{name}").split()
        for name in folder.names(f"{PUBLISHED}/*.txt")
    )


def _database_location(snapshot: Snapshot) -> str:
    """Return the database directory. It contains no data, so dropping the database only unpublishes the tables."""
    return snapshot.warehouse.folder.uri("_catalog")


def _owns_database(snapshot: Snapshot, database: str) -> bool:
    catalog = snapshot.spark.catalog
    name = quoted(database)
    return catalog.databaseExists(name) and catalog.getDatabase(
        name
    ).description == _database_location(snapshot)


def _refresh_views(snapshot: Snapshot, database: str, tables: Sequence[str]) -> None:
    """Replace the views, registering all layers first so they switch in quick succession with no dangling foreign keys."""
    tables = list(filter(snapshot.has, tables))
    sources = map_concurrently(
        snapshot.spark,
        lambda table: _register_layer_partitions(snapshot, database, table),
        tables,
    )
    for table, source in zip(tables, sources):
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{table} AS {_latest_rows_sql(snapshot, table, source)}"
        )


def _register_layer_partitions(snapshot: Snapshot, database: str, table: str) -> str:
    """Register the layers as partitions of an external table and return its name.

    Sessions cache table schemas, so each schema version gets its own external table.
    """
    metadata = snapshot.tables[table]
    spark = snapshot.spark
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}"
        for field in metadata.schema
    )
    source = f"{quoted(database)}.layers_of_{table}_{uuid.uuid5(uuid.NAMESPACE_OID, columns_ddl).hex[:8]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {source} ({columns_ddl}, write string) USING parquet
            PARTITIONED BY ({", ".join(["write", *metadata.partition_by])})
            LOCATION {sql_literal(snapshot.warehouse.folder.uri(table))}"""
    )
    partitions = [f"write = '{layer.write}'" for layer in metadata.layers]
    if metadata.partition_by:
        partitions = [
            f"{spec}, {metadata.partition_by[0]} = {sql_literal(value)}"
            for spec, layer in zip(partitions, metadata.layers)
            for value in snapshot.partitions(table, [layer])
        ]
    if partitions:
        spark.sql(
            f"ALTER TABLE {source} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in partitions)}"
        )
    return source


def _latest_rows_sql(snapshot: Snapshot, table: str, source: str) -> str:
    metadata = snapshot.tables[table]

    def build_subquery(layers) -> str:
        return f"(SELECT * FROM {source} WHERE write IN ({', '.join(sql_literal(layer.write) for layer in layers)}))"

    query = f"SELECT {', '.join(map(quoted, metadata.schema.names))} FROM {build_subquery(metadata.layers)} AS stored"
    if upsert_layers := [layer for layer in metadata.layers if layer.replaces]:
        query += f" LEFT ANTI JOIN {build_subquery(upsert_layers)} AS newer ON {replaced_row_condition(metadata.key)}"
    return query
