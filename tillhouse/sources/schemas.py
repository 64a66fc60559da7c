"""Explicit schemas for all inputs. Schema inference is not used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
MONEY = DecimalType(14, 2)
SIZE = DecimalType(12, 2)

# A row's position in its export, used to order rows with duplicate keys. Not a business column.
LINE_NO = "line_no"

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    **dict.fromkeys(ORDER_TIMESTAMPS, TIME),
}

# Schemas of the nine marketplace exports. Column names match the source, including its misspellings.
RAW_SCHEMAS = {
    "raw_orders": _schema(**_ORDER),
    "raw_order_items": _schema(
        line_no=BIGINT,
        order_id=TEXT,
        order_item_id=BIGINT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=MONEY,
        freight_value=MONEY,
    ),
    "raw_order_payments": _schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    "raw_order_reviews": _schema(
        line_no=BIGINT,
        review_id=TEXT,
        order_id=TEXT,
        review_score=SMALLINT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "raw_customers": _schema(
        line_no=BIGINT,
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=BIGINT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "raw_sellers": _schema(
        line_no=BIGINT,
        seller_id=TEXT,
        seller_zip_code_prefix=BIGINT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "raw_products": _schema(
        line_no=BIGINT,
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=SIZE,
        product_length_cm=SIZE,
        product_height_cm=SIZE,
        product_width_cm=SIZE,
    ),
    "raw_geolocation": _schema(
        geolocation_zip_code_prefix=BIGINT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "raw_category_translation": _schema(
        line_no=BIGINT, product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

# Incremental inputs that arrive between full exports, plus `export_files`: a full export as a table of CSV files.
ARRIVAL_SCHEMAS = {
    "order_updates": _schema(update_id=BIGINT, exported_at=TIME, **_ORDER),
    "csv_files": _schema(file_id=BIGINT, dataset=TEXT, received_at=TIME, content=TEXT),
    "intelligence_feeds": _schema(feed_id=BIGINT, received_at=TIME, payload=TEXT),
    "export_files": _schema(file_id=BIGINT, dataset=TEXT, content=TEXT),
}

INPUT_SCHEMAS = RAW_SCHEMAS | ARRIVAL_SCHEMAS


def business_fields(table: str) -> list[StructField]:
    """Return the fields required in an export of `table`."""
    return [field for field in INPUT_SCHEMAS[table] if field.name != LINE_NO]
