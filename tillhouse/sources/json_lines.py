"""Export any table or query result as JSON Lines."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.files import HadoopFolder
from tillhouse.functions.dates import to_utc_ntz, format_iso_timestamp
from tillhouse.operators.frames import quoted

_SCHEMA_FILE = "_schema.json"
_CONVERTED_TYPES = (
    DecimalType,
    DateType,
    TimestampNTZType,
    TimestampType,
    ArrayType,
    MapType,
    StructType,
)


def to_json_compatible(df: DataFrame) -> DataFrame:
    """Recursively convert decimals to doubles, and dates and timestamps to ISO 8601 strings."""
    fields_to_convert = [
        field for field in df.schema if isinstance(field.dataType, _CONVERTED_TYPES)
    ]
    return df.withColumns(
        {
            field.name: _to_json_value(df[quoted(field.name)], field.dataType)
            for field in fields_to_convert
        }
    )


def write_json_lines(df: DataFrame, location: str) -> str:
    """Write `df` to a new versioned directory under `location` and return its path.

    Existing data is never overwritten. The schema file acts as the commit marker, so a failed export leaves the
    previous version current.
    """
    folder = HadoopFolder(df.sparkSession, location)
    versions = _list_editions(folder)
    next_version = f"edition-{int(versions[-1].removeprefix('edition-')) + 1 if versions else 1:06d}"
    json_df = to_json_compatible(df)
    json_df.write.json(folder.path(next_version), ignoreNullFields=False)
    folder.create_text(f"{next_version}/{_SCHEMA_FILE}", json_df.schema.json())
    return folder.path(next_version)


def read_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest complete export version under `location`."""
    folder = HadoopFolder(spark, location)
    for version in reversed(_list_editions(folder)):
        if folder.exists(f"{version}/{_SCHEMA_FILE}"):
            schema = StructType.fromJson(
                json.loads(folder.read_text(f"{version}/{_SCHEMA_FILE}"))
            )
            return spark.read.schema(schema).json(folder.path(version), mode="FAILFAST")
    raise FileNotFoundError(f"{location} holds no complete export.")


def _list_editions(folder: HadoopFolder) -> list[str]:
    return folder.names("edition-" + "[0-9]" * 6)


def _to_json_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DecimalType():
            return value.cast("double")
        case DateType():
            return value.cast("string")
        case TimestampNTZType():
            return format_iso_timestamp(value)
        case TimestampType():
            return concat(format_iso_timestamp(to_utc_ntz(value)), lit("+00:00"))
        case ArrayType():
            return transform(
                value, lambda element: _to_json_value(element, data_type.elementType)
            )
        case MapType():
            with_json_keys = transform_keys(
                value, lambda k, _: _to_json_value(k, data_type.keyType)
            )
            return transform_values(
                with_json_keys, lambda _, v: _to_json_value(v, data_type.valueType)
            )
        case StructType():
            fields = [
                _to_json_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
    return value
