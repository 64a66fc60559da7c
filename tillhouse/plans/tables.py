"""Definitions of the nine warehouse tables: their keys, constraints and foreign key relationships."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from tillhouse.operators.constraints import (
    Rule,
    Table,
    in_range,
    max_length,
    non_negative,
    not_null,
)
from tillhouse.plans.dimensions import FLAGGED_PAYMENT_TYPES
from tillhouse.plans.fact import LINE_KEY
from tillhouse.plans.notes import NOTE_KEY, TRACKS

AUDIT_COLUMNS = ("created_at", "updated_at")
STATE_LENGTH = 2

# Metadata columns stored alongside the model's columns, used for partitioning and for ordering row versions.
BOOKKEEPING_COLUMNS = frozenset(
    "line_no purchase_month exported_at update_id received_at file_id feed_id item_no version_count".split()
)


class DateRole(NamedTuple):
    """An order timestamp column and the fact table's corresponding foreign key to the date dimension."""

    timestamp: str
    key: str


DATE_ROLES = {
    "purchase": DateRole("order_purchase_timestamp", "purchase_date_sk"),
    "approval": DateRole("order_approved_at", "approved_date_sk"),
    "carrier": DateRole("order_delivered_carrier_date", "delivered_carrier_date_sk"),
    "delivery": DateRole("order_delivered_customer_date", "delivered_customer_date_sk"),
    "estimate": DateRole("order_estimated_delivery_date", "estimated_delivery_date_sk"),
}

# Foreign keys required on every order line. The other six are nullable.
REQUIRED_KEYS = (
    "customer_sk",
    "product_sk",
    "seller_sk",
    "payment_summary_sk",
    "purchase_date_sk",
    "estimated_delivery_date_sk",
)

_AMOUNT_COLUMNS = ("product_revenue", "freight_value", "total_item_value")


def _table(
    name: str,
    natural_key: tuple[str, ...],
    surrogate_key: str,
    *rules: Rule,
    **table_options,
) -> Table:
    not_null_rules = not_null(surrogate_key, *natural_key, *AUDIT_COLUMNS)
    return Table(
        name, natural_key, surrogate_key, (*not_null_rules, *rules), **table_options
    )


DIM_DATE = _table(
    "dim_date",
    ("full_date",),
    "date_sk",
    *not_null(
        "year",
        "quarter",
        "month",
        "month_name",
        "day",
        "day_of_week",
        "day_name",
        "week_of_year",
        "is_weekend",
    ),
    in_range("quarter", 1, 4),
    in_range("month", 1, 12),
    in_range("day", 1, 31),
    in_range("day_of_week", 1, 7),
    in_range("week_of_year", 1, 53),
)
DIM_GEOLOCATION = _table(
    "dim_geolocation",
    ("zip_code_prefix",),
    "geolocation_sk",
    *not_null("source_row_count"),
    in_range("source_row_count", 1),
    max_length("state", STATE_LENGTH),
)
DIM_CUSTOMER = _table(
    "dim_customer",
    ("customer_id",),
    "customer_sk",
    *not_null("customer_unique_id"),
    max_length("customer_state", STATE_LENGTH),
    foreign_keys={"geolocation_sk": DIM_GEOLOCATION.name},
)
DIM_PRODUCT = _table("dim_product", ("product_id",), "product_sk")
DIM_SELLER = _table(
    "dim_seller",
    ("seller_id",),
    "seller_sk",
    max_length("seller_state", STATE_LENGTH),
    foreign_keys={"geolocation_sk": DIM_GEOLOCATION.name},
)
DIM_PAYMENT_SUMMARY = _table(
    "dim_payment_summary",
    ("order_id",),
    "payment_summary_sk",
    *not_null("payment_count", "payment_type_count", "total_payment_value"),
    *not_null(*(f"has_{payment_type}" for payment_type in FLAGGED_PAYMENT_TYPES)),
    *non_negative(
        "payment_count",
        "payment_type_count",
        "max_payment_installments",
        "total_payment_value",
    ),
)
DIM_REVIEW = _table(
    "dim_review",
    ("order_id",),
    "review_sk",
    *not_null("review_count", "is_canonical_review"),
    in_range("review_score", 1, 5),
    in_range("review_count", 1),
)
FACT = _table(
    "fact_order_items",
    LINE_KEY,
    "order_item_sk",
    *not_null(
        "customer_id", "product_id", "seller_id", *REQUIRED_KEYS, *_AMOUNT_COLUMNS
    ),
    *not_null(
        "order_status",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "shipping_limit_date",
    ),
    *non_negative(*_AMOUNT_COLUMNS),
    foreign_keys={
        "customer_sk": DIM_CUSTOMER.name,
        "product_sk": DIM_PRODUCT.name,
        "seller_sk": DIM_SELLER.name,
        "payment_summary_sk": DIM_PAYMENT_SUMMARY.name,
        "review_sk": DIM_REVIEW.name,
        "customer_geolocation_sk": DIM_GEOLOCATION.name,
        "seller_geolocation_sk": DIM_GEOLOCATION.name,
        **{role.key: DIM_DATE.name for role in DATE_ROLES.values()},
    },
    partition_by=("purchase_month",),
)
DIM_NOTES = _table(
    "dim_external_intelligence",
    NOTE_KEY,
    "external_intelligence_sk",
    *not_null("intelligence_date"),
    Rule("intelligence_track", "known_value", f"intelligence_track IN {TRACKS}"),
)

CORE_DIMENSIONS = (
    DIM_DATE,
    DIM_GEOLOCATION,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_PAYMENT_SUMMARY,
    DIM_REVIEW,
)
CORE_TABLES = (*CORE_DIMENSIONS, FACT)
TABLES = {table.name: table for table in (*CORE_TABLES, DIM_NOTES)}


def attribute_columns(table: Table, columns: Iterable[str]) -> list[str]:
    """Return a table's descriptive columns, excluding keys, audit timestamps and bookkeeping columns."""
    excluded = {
        *table.natural_key,
        table.surrogate_key,
        *table.foreign_keys,
        *AUDIT_COLUMNS,
        *BOOKKEEPING_COLUMNS,
    }
    return [column for column in columns if column not in excluded]


def required_columns(table: Table) -> set[str]:
    """Return the columns declared NOT NULL. Excludes the estimated delivery date key, although loads require it."""
    return {rule.column for rule in table.rules if rule.name == "not_null"} - {
        DATE_ROLES["estimate"].key
    }
