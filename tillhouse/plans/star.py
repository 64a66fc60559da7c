"""Reporting interface to the star schema: order lines joined with only the requested dimension attributes.

A report is written once against `Star`. It runs on a loaded warehouse through `StoredStar`, or directly on the raw
exports through `RawStar`, which stores nothing. Spark can't tell that a lookup is many-to-one, so it never
eliminates an unused join; requesting attributes by name keeps such joins out of the query plan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import (
    broadcast_if_small,
    prefilter_by_batch_keys,
    require_unique,
)
from tillhouse.plans import dimensions
from tillhouse.plans.fact import LINE_COLUMNS, LINE_KEY, ParentTables, order_lines
from tillhouse.plans.notes import build_note_dimension
from tillhouse.plans.tables import DATE_ROLES, FACT, TABLES
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import LINE_NO
from tillhouse.sources.store import Snapshot


class DimensionLink(NamedTuple):
    """A foreign key from the fact table to a dimension. `attributes` maps output names to dimension columns."""

    key: str
    attributes: Mapping[str, str]


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _geolocation_link(role: str) -> DimensionLink:
    columns = {
        "geolocation_zip": "zip_code_prefix",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    return DimensionLink(
        f"{role}_geolocation_sk",
        {f"{role}_{name}": column for name, column in columns.items()},
    )


DIMENSION_LINKS = {
    "customer": DimensionLink(
        "customer_sk",
        _identity_mapping(
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ),
    ),
    "customer_place": _geolocation_link("customer"),
    "seller": DimensionLink(
        "seller_sk",
        _identity_mapping("seller_zip_code_prefix", "seller_city", "seller_state"),
    ),
    "seller_place": _geolocation_link("seller"),
    "product": DimensionLink(
        "product_sk",
        _identity_mapping(
            "product_category_name",
            "product_category_name_english",
            "product_name_length",
            "product_description_length",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
            "product_volume_cm3",
        ),
    ),
    "payment_summary": DimensionLink(
        "payment_summary_sk",
        _identity_mapping(
            "payment_count",
            "payment_type_count",
            "primary_payment_type",
            "max_payment_installments",
            "total_payment_value",
            *(
                f"has_{payment_type}"
                for payment_type in dimensions.FLAGGED_PAYMENT_TYPES
            ),
        ),
    ),
    "review": DimensionLink(
        "review_sk",
        _identity_mapping("review_score", "review_response_days", "review_count"),
    ),
}

_ORDER_GRAIN_DIMENSIONS = ("payment_summary", "review")

# All fact columns and dimension attributes that can be requested for an order line.
ATTRIBUTES = frozenset(LINE_COLUMNS).union(
    *(link.attributes for link in DIMENSION_LINKS.values())
)


class Star(ABC):
    """Interface for reading warehouse tables and order lines with dimension attributes."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the named table, which must be one of `table_names`."""

    def table_names(self) -> list[str]:
        """List the nine model tables, plus any additional tables written by jobs."""
        return list(TABLES)

    def parties(self, role: str) -> DataFrame:
        """Return the cleaned customers or sellers, for callers that don't need geolocation columns."""
        return self.table(f"dim_{role}")

    @abstractmethod
    def lines(self, *columns: str) -> DataFrame:
        """Return all order lines with their key and the requested fact columns or dimension attributes.

        Defaults to all order line columns if none are requested.
        """

    @abstractmethod
    def place_key(self, role: str) -> tuple[str, ...]:
        """Return the order line columns that determine the customer's or seller's geolocation."""

    @abstractmethod
    def with_place(
        self, rows: DataFrame, role: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add geolocation columns, given as {alias: geolocation column}, to rows that contain the `place_key`."""


class StoredStar(Star):
    """A star schema backed by a warehouse snapshot at a single commit."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.snapshot.read(name)
        return self._tables[name]

    def table_names(self) -> list[str]:
        return list(dict.fromkeys([*TABLES, *self.snapshot.tables]))

    def follow(
        self, lines: DataFrame, key: str, attributes: Mapping[str, str]
    ) -> DataFrame:
        """Left join the dimension referenced by `key`, adding `attributes` given as {alias: dimension column}."""
        return lines.join(self._target(key, attributes), key, "left")

    def resolve(
        self, lines: DataFrame, attributes_by_key: Mapping[str, Mapping[str, str]]
    ) -> DataFrame:
        """Replace foreign keys with the dimension attributes that `follow` would add for each.

        The largest dimensions are joined first, while the rows are narrow. Small ones are broadcast to avoid a shuffle.
        """
        passthrough_columns = [
            column for column in lines.columns if column not in attributes_by_key
        ]
        for key in sorted(
            attributes_by_key,
            key=lambda key: -self.snapshot.tables[FACT.foreign_keys[key]].rows,
        ):
            lines = lines.join(
                broadcast_if_small(self._target(key, attributes_by_key[key])),
                key,
                "left",
            )
        return lines.select(
            *passthrough_columns,
            *(name for attributes in attributes_by_key.values() for name in attributes),
        )

    def _target(self, key: str, attributes: Mapping[str, str]) -> DataFrame:
        dimension = TABLES[FACT.foreign_keys[key]]
        return _select_aliased(
            self.table(dimension.name), {key: dimension.surrogate_key, **attributes}
        )

    def place_key(self, role: str) -> tuple[str, ...]:
        return (DIMENSION_LINKS[f"{role}_place"].key,)

    def with_place(
        self, rows: DataFrame, role: str, columns: Mapping[str, str]
    ) -> DataFrame:
        return self.follow(rows, *self.place_key(role), columns)

    def parents(self, orders: DataFrame, *, are_few: bool = False) -> ParentTables:
        """Return the parent tables that items must match to load, with twelve surrogate keys from stored dimensions.

        Set `are_few` for a small batch, to prefilter the order-grain dimensions to its orders. Otherwise those
        dimensions and the customers have as many rows as the orders, so a sort-merge join is forced regardless of
        Spark's size estimate from their compressed files.
        """
        dates = broadcast_if_small(
            self.table("dim_date").select("full_date", "date_sk")
        )

        def with_order_keys(df: DataFrame) -> DataFrame:
            for role in DATE_ROLES.values():
                with_date = df.selectExpr("*", f"date({role.timestamp}) AS full_date")
                keys = dates.selectExpr("full_date", f"date_sk AS {role.key}")
                df = with_date.join(keys, "full_date", "left").drop("full_date")
            for name in ("dim_payment_summary", "dim_review"):
                keys = self.table(name).select("order_id", TABLES[name].surrogate_key)
                keys = (
                    prefilter_by_batch_keys(keys, orders, "order_id")
                    if are_few
                    else keys.hint("merge")
                )
                df = df.join(keys, "order_id", "left")
            return df

        customers, sellers = (
            self.table(f"dim_{role}").selectExpr(
                f"{role}_id", f"{role}_sk", f"geolocation_sk AS {role}_geolocation_sk"
            )
            for role in ("customer", "seller")
        )
        products = self.table("dim_product").select("product_id", "product_sk")
        return ParentTables(
            orders,
            customers if are_few else customers.hint("merge"),
            products,
            sellers,
            with_order_keys,
        )

    def lines(self, *columns: str) -> DataFrame:
        lines = self.table(FACT.name)
        for link_name, attributes in group_attributes_by_dimension(
            _validate_attributes(set(columns) - set(FACT.foreign_keys))
        ).items():
            if link_name in _ORDER_GRAIN_DIMENSIONS:
                dimension_df = (
                    self.table(f"dim_{link_name}")
                    .select("order_id", *attributes)
                    .alias(link_name)
                )
                joined = lines.alias("line").join(
                    dimension_df, expr(dimension_join_condition(link_name)), "left"
                )
                lines = joined.select("line.*", *attributes)
            else:
                lines = self.follow(lines, DIMENSION_LINKS[link_name].key, attributes)
        return lines.selectExpr(*dict.fromkeys([*LINE_KEY, *(columns or LINE_COLUMNS)]))


class RawStar(Star):
    """A star schema computed directly from raw exports, without surrogate keys or audit timestamps."""

    def __init__(self, exports: Exports):
        self.exports = exports

    def table(self, name: str) -> DataFrame:
        raw = self.exports
        match name:
            case "dim_date":
                return dimensions.build_date_dimension(
                    raw["raw_orders"], raw["raw_order_items"], raw["raw_order_reviews"]
                )
            case "dim_geolocation":
                return dimensions.build_geolocation_dimension(raw["raw_geolocation"])
            case "dim_customer" | "dim_seller":
                return self.parties(
                    name.removeprefix("dim_"), {"geolocation_zip": "zip_code_prefix"}
                )
            case "dim_product":
                return dimensions.build_product_dimension(
                    raw["raw_products"], raw["raw_category_translation"]
                )
            case "dim_payment_summary":
                return dimensions.build_payment_summary_dimension(
                    raw["raw_orders"], raw["raw_order_payments"]
                )
            case "dim_review":
                return dimensions.build_review_dimension(raw["raw_order_reviews"]).drop(
                    LINE_NO
                )
            case "dim_external_intelligence":
                return build_note_dimension(raw["intelligence_feeds"])
            case "fact_order_items":
                require_unique(raw["raw_orders"], ["order_id"], "raw_orders")
                return self.lines()
        raise KeyError(f"Unknown table {name!r}. Valid tables: {', '.join(TABLES)}")

    def parties(
        self, role: str, geo_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the cleaned customers or sellers. Geolocation data is read only if `geo_columns` are requested."""
        parties = dimensions.build_party_dimension(self.exports[f"raw_{role}s"], role)
        return self.with_place(parties, role, geo_columns) if geo_columns else parties

    def place_key(self, role: str) -> tuple[str, ...]:
        return f"{role}_state", f"{role}_city", f"{role}_zip_code_prefix"

    def with_place(
        self, rows: DataFrame, role: str, columns: Mapping[str, str]
    ) -> DataFrame:
        return dimensions.with_place(
            rows, role, self.table("dim_geolocation"), **columns
        )

    def lines(self, *columns: str) -> DataFrame:
        # Add attributes through the joins that the fact table already needs, to avoid another shuffle of the items.
        requested = group_attributes_by_dimension(_validate_attributes(columns))
        parents = ParentTables.from_exports(self.exports)._asdict()
        for role in ("customer", "seller"):
            party_columns = requested.get(role, {})
            geo_columns = requested.get(f"{role}_place", {})
            if party_columns or geo_columns:
                parents[f"{role}s"] = self.parties(role, geo_columns).select(
                    f"{role}_id", *party_columns, *geo_columns
                )
        if "product" in requested:
            parents["products"] = self.table("dim_product").select(
                "product_id", *requested["product"]
            )
        if "review" in requested:
            reviews = self.table("dim_review").select("order_id", *requested["review"])
            parents["orders"] = parents["orders"].join(reviews, "order_id", "left")
        if "payment_summary" in requested:
            parents["orders"] = dimensions.with_payment_summary(
                parents["orders"], self.exports["raw_order_payments"]
            )
        return order_lines(
            self.exports["raw_order_items"], ParentTables(**parents), columns
        ).drop(LINE_NO)


def dimension_join_condition(link_name: str) -> str:
    """Build the SQL join condition between the stored fact table (aliased 'line') and a dimension aliased `link_name`.

    Order-grain dimensions are joined last, on `order_id`, so that they share one shuffle with the order count.
    This matches the same row as the foreign key, provided that the key is not null.
    """
    key = DIMENSION_LINKS[link_name].key
    if link_name in _ORDER_GRAIN_DIMENSIONS:
        return f"line.order_id = {link_name}.order_id AND line.{key} IS NOT NULL"
    return f"line.{key} = {link_name}.{TABLES[FACT.foreign_keys[key]].surrogate_key}"


def _validate_attributes(attributes: Iterable[str]) -> set[str]:
    names = set(attributes)
    if unknown := sorted(names - ATTRIBUTES):
        raise ValueError(
            f"Unknown attribute {unknown[0]!r}. Valid attributes: {', '.join(sorted(ATTRIBUTES))}"
        )
    return names


def group_attributes_by_dimension(names: Collection[str]) -> dict[str, dict[str, str]]:
    """Group the requested attributes by dimension link, omitting links that provide none of them."""
    attributes_by_link = {
        link_name: {
            name: column for name, column in link.attributes.items() if name in names
        }
        for link_name, link in DIMENSION_LINKS.items()
    }
    return {
        link_name: columns
        for link_name, columns in attributes_by_link.items()
        if columns
    }


def _select_aliased(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(*(f"{column} AS {name}" for name, column in columns.items()))
