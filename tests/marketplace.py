"""Helpers for building small test exports. All IDs, locations and comments are synthetic."""

import json
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import INPUT_SCHEMAS

FIRST_LOAD, SECOND_LOAD, THIRD_LOAD = (datetime(2023, 4, day) for day in (1, 2, 3))

# One valid default row per table. Tests specify only the columns they override.
DEFAULT_ROWS = {
    "raw_orders": {
        "order_id": "o1",
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2023-01-02 09:00",
        "order_delivered_customer_date": "2023-01-06 15:00",
        "order_estimated_delivery_date": "2023-01-10",
    },
    "raw_order_items": {
        "order_id": "o1",
        "order_item_id": 1,
        "product_id": "p1",
        "seller_id": "s1",
        "shipping_limit_date": "2023-01-04",
        "price": 100,
        "freight_value": 20,
    },
    "raw_order_payments": {
        "order_id": "o1",
        "payment_sequential": 1,
        "payment_type": "boleto",
        "payment_installments": 1,
        "payment_value": 120,
    },
    "raw_order_reviews": {
        "review_id": "r1",
        "order_id": "o1",
        "review_score": 5,
        "review_creation_date": "2023-01-07",
        "review_answer_timestamp": "2023-01-08",
    },
    "raw_customers": {
        "customer_id": "c1",
        "customer_unique_id": "u1",
        "customer_zip_code_prefix": 1000,
        "customer_city": "Vila Azul",
        "customer_state": "AA",
    },
    "raw_sellers": {
        "seller_id": "s1",
        "seller_zip_code_prefix": 1000,
        "seller_city": "Vila Azul",
        "seller_state": "AA",
    },
    "raw_products": {"product_id": "p1", "product_category_name": "redes"},
    "raw_geolocation": {
        "geolocation_zip_code_prefix": 1000,
        "geolocation_lat": -10.0,
        "geolocation_lng": -50.0,
        "geolocation_city": "vila azul",
        "geolocation_state": "AA",
    },
    "raw_category_translation": {
        "product_category_name": "redes",
        "product_category_name_english": "hammocks",
    },
    "csv_files": {"dataset": "customers", "received_at": "2023-04-05"},
    "export_files": {"content": ""},
    "intelligence_feeds": {"received_at": "2023-04-05", "payload": '{"items": []}'},
}
DEFAULT_ROWS["order_updates"] = {
    "exported_at": "2023-04-05",
    **DEFAULT_ROWS["raw_orders"],
}

_COLUMN_ALIASES = {
    "purchased": "order_purchase_timestamp",
    "delivered": "order_delivered_customer_date",
    "estimated": "order_estimated_delivery_date",
    "created": "review_creation_date",
    "answered": "review_answer_timestamp",
    "category": "product_category_name",
    "english": "product_category_name_english",
}


def make_arrow_table(table_name: str, row_overrides: list[dict]) -> pa.Table:
    """Build sequentially numbered rows from overrides. Timestamps accept ISO strings; decimals accept any number."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])

    def cast_value(field, value):
        if isinstance(value, str) and pa.types.is_timestamp(field.type):
            return datetime.fromisoformat(value)
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    rows = []
    for row_number, overrides in enumerate(row_overrides, 1):
        resolved_overrides = {
            _COLUMN_ALIASES.get(column, column): value
            for column, value in overrides.items()
        }
        assert set(resolved_overrides) <= set(schema.names)
        row = (
            dict.fromkeys(["line_no", "update_id", "file_id", "feed_id"], row_number)
            | DEFAULT_ROWS[table_name]
            | resolved_overrides
        )
        rows.append(
            {field.name: cast_value(field, row.get(field.name)) for field in schema}
        )
    return pa.Table.from_pylist(rows, schema)


def frame(spark: SparkSession, table_name: str, row_overrides: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, row_overrides), INPUT_SCHEMAS[table_name]
    )


def write_exports(spark: SparkSession, folder: Path, **tables: list[dict]) -> Exports:
    """Write all input tables as Parquet. Unspecified tables get a single default row."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [{}])), folder / f"{name}.parquet"
        )
    return Exports(spark, str(folder))


def make_note(**overrides) -> dict:
    key = {
        "intelligence_track": "product_category_market",
        "entity_type": "product_category",
    }
    return key | {"entity_value": "hammocks", "search_query": "outlook"} | overrides


def feed(*items, **columns) -> dict:
    return {"payload": json.dumps({"items": items}), **columns}


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars for a single column. Nulls sort first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
