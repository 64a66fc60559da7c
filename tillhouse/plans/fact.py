"""The order item fact table. Its grain is the order line: one row per order and item number."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import calendar_days_between
from tillhouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_batch_keys,
)
from tillhouse.operators.ranking import first_per_key
from tillhouse.session import stored
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import LINE_NO, ORDER_TIMESTAMPS, RAW_SCHEMAS

LINE_KEY = ("order_id", "order_item_id")

LINE_COLUMNS = (
    *LINE_KEY,
    "customer_id",
    "product_id",
    "seller_id",
    "order_status",
    *ORDER_TIMESTAMPS,
    "shipping_limit_date",
    "product_revenue",
    "freight_value",
    "total_item_value",
    "delivery_days",
    "estimated_delivery_days",
    "delay_days",
    "is_late",
)

# Checked in order: the first null column determines an item's rejection reason.
_REQUIRED_COLUMN_BY_REASON = {
    "no_item_number": "order_item_id",
    "unknown_order": "order_found",
    "unknown_customer": "customer_found",
    "unknown_product": "product_found",
    "unknown_seller": "seller_found",
    "no_purchase_time": "order_purchase_timestamp",
    "no_estimate": "order_estimated_delivery_date",
    # These apply only when joining to stored dimensions that are older than the orders.
    "no_payment_summary_key": "payment_summary_sk",
    "no_purchase_date_key": "purchase_date_sk",
    "no_estimate_date_key": "estimated_delivery_date_sk",
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class ParentTables(NamedTuple):
    """The tables an order item must match, each unique by ID. Their other columns are propagated to the lines.

    `with_order_keys` adds order-level keys to any DataFrame that has the order columns.
    """

    orders: DataFrame
    customers: DataFrame | None
    products: DataFrame
    sellers: DataFrame
    with_order_keys: Callable[[DataFrame], DataFrame] = _identity

    @classmethod
    def from_exports(cls, exports: Exports) -> ParentTables:
        """Build parent tables from the exported orders and the distinct customer, product and seller IDs."""
        id_dfs = (
            exports[f"raw_{entity}s"].select(f"{entity}_id").distinct()
            for entity in ("customer", "product", "seller")
        )
        return cls(exports["raw_orders"], *id_dfs)

    def with_customers_in_orders(self) -> ParentTables:
        """Pre-join customers to orders and add order-level keys and measures, for reuse across item batches."""
        if self.customers is None:
            return self
        orders = _with_delivery_measures(
            self.with_order_keys(_join_orders_to_customers(self))
        )
        return self._replace(orders=orders, customers=None, with_order_keys=_identity)

    def measured(self) -> ParentTables:
        """Broadcast products and sellers if they are small enough. Each broadcast avoids a shuffle of all items."""
        return self._replace(
            products=broadcast_if_small(self.products),
            sellers=broadcast_if_small(self.sellers),
        )

    def for_items(self, items: DataFrame) -> ParentTables:
        """Filter products and sellers to the batch's keys at scan time to avoid shuffling the full tables."""
        products = prefilter_by_batch_keys(self.products, items, "product_id")
        sellers = prefilter_by_batch_keys(self.sellers, items, "seller_id")
        return self._replace(products=products, sellers=sellers)


def order_lines(
    items: DataFrame, parents: ParentTables, columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid items with their revenue and delivery measures, keeping the first exported row per key.

    The output has the line key, `line_no` and `columns`, which defaults to all line and parent columns.

    Customers are joined to orders because there are fewer orders than items. The `order_id` join comes last so that
    deduplication and order counts reuse its partitioning.
    """
    orders = _join_parent(
        _with_delivery_measures(
            _drop_incomplete_rows(parents.with_order_keys(parents.orders))
        ),
        parents.customers,
        "customer_id",
    )
    valid_items = lookup_join(
        _join_products_and_sellers(items, parents), orders, "order_id", "inner"
    )
    return first_per_key(_select_line_columns(valid_items, columns), LINE_KEY, LINE_NO)


def sifted_items(items: DataFrame, parents: ParentTables) -> DataFrame:
    """Return deduplicated lines and rejected items together, computed in one pass.

    Split the result with `select_valid_lines` and `select_rejected_items`. `copies` is the number of valid items
    with a line's key before deduplication.
    """
    validated = _select_line_columns(_validate_items(items, parents)).selectExpr(
        "*", f"IF(reason IS NULL, NULL, {LINE_NO}) AS reject_no"
    )
    return first_per_key(
        validated, [*LINE_KEY, "reject_no"], LINE_NO, {"copies": "count(1)"}
    ).drop("reject_no")


def select_valid_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason", "copies")


def select_rejected_items(validated: DataFrame) -> DataFrame:
    rejected = validated.filter("reason IS NOT NULL").withColumnRenamed(
        "product_revenue", "price"
    )
    return rejected.select(*RAW_SCHEMAS["raw_order_items"].names, "reason")


def find_excluded_items(items: DataFrame, parents: ParentTables) -> DataFrame:
    """Return excluded items with their `reason`. Valid items after the first per key are marked 'duplicate'."""
    validated = stored(
        _validate_items(items, parents).select(*items.columns, "reason"), "screened"
    )
    duplicate_keys = (
        validated.filter("reason IS NULL")
        .groupBy(*LINE_KEY)
        .agg(expr(f"min({LINE_NO}) AS first_line_no"), expr("count(1) AS copies"))
        .filter("copies > 1")
    )
    flagged = lookup_join(validated, duplicate_keys, LINE_KEY).selectExpr(
        *items.columns,
        f"coalesce(reason, IF({LINE_NO} > first_line_no, 'duplicate', NULL)) AS reason",
    )
    return flagged.filter("reason IS NOT NULL")


def _validate_items(items: DataFrame, parents: ParentTables) -> DataFrame:
    """Join items to their parent tables and add a rejection `reason`, which is null for valid items.

    Order-level keys and measures are added after the last shuffle, which the payment summary and review joins reuse.
    """
    joined = lookup_join(items, _found("product", parents.products), "product_id")
    joined = lookup_join(joined, _found("seller", parents.sellers), "seller_id")
    if parents.customers is None:
        joined = lookup_join(joined, parents.orders, "order_id")
    else:
        joined = _with_delivery_measures(
            parents.with_order_keys(
                lookup_join(joined, _join_orders_to_customers(parents), "order_id")
            )
        )
    available_columns = joined.columns
    when_clauses = [
        f"WHEN {column} IS NULL THEN '{reason}'"
        for reason, column in _REQUIRED_COLUMN_BY_REASON.items()
        if column in available_columns
    ]
    match_flags = "order_found, customer_found, product_found, seller_found"
    return joined.selectExpr(
        f"* EXCEPT ({match_flags})", f"CASE {' '.join(when_clauses)} END AS reason"
    )


def _join_orders_to_customers(parents: ParentTables) -> DataFrame:
    return lookup_join(
        _found("order", parents.orders),
        _found("customer", parents.customers),
        "customer_id",
    )


def _found(entity: str, rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"true AS {entity}_found")


def _with_delivery_measures(orders: DataFrame) -> DataFrame:
    """Add the delivery measures, which depend only on order columns."""
    purchased, _, _, delivered, estimated = ORDER_TIMESTAMPS
    return orders.withColumns(
        {
            "delivery_days": calendar_days_between(purchased, delivered),
            "estimated_delivery_days": calendar_days_between(purchased, estimated),
            "delay_days": calendar_days_between(estimated, delivered),
            # Estimates are at midnight, so a delivery on the estimated day is late with a delay of 0 days.
            "is_late": expr(f"{delivered} > {estimated}"),
        }
    )


def _select_line_columns(joined: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    requested_columns = columns or [
        *LINE_COLUMNS,
        *(column for column in joined.columns if column != "price"),
    ]
    revenue_exprs = {
        "product_revenue": "price",
        "total_item_value": "price + freight_value",
    }
    output_columns = dict.fromkeys([*LINE_KEY, *requested_columns, LINE_NO])
    return joined.selectExpr(
        *(
            f"{revenue_exprs[name]} AS {name}" if name in revenue_exprs else name
            for name in output_columns
        )
    )


def _join_products_and_sellers(items: DataFrame, parents: ParentTables) -> DataFrame:
    with_product = _join_parent(
        _drop_incomplete_rows(items), parents.products, "product_id"
    )
    return _join_parent(with_product, parents.sellers, "seller_id")


def _drop_incomplete_rows(rows: DataFrame) -> DataFrame:
    required_columns = [
        column
        for column in rows.columns
        if column in _REQUIRED_COLUMN_BY_REASON.values()
    ]
    return rows.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns)
    )


def _join_parent(rows: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(
        rows, parent, join_key, "left_semi" if parent.columns == [join_key] else "inner"
    )
