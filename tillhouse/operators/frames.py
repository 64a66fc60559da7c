"""Helpers for building DataFrames and SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_object(*columns: str) -> str:
    """Build a SQL expression that serializes the columns as a JSON object, including null fields."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression to block filter pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions, regardless of their cost.
    """
    return df.selectExpr("inline(array(struct(*)))")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few report rows via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
