"""The seven core dimensions, each with one row per natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.dates import calendar_parts, elapsed_days
from tillhouse.functions.text import normalize_code, fold
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_key, latest, rank_by, smallest
from tillhouse.sources.schemas import LINE_NO, ORDER_TIMESTAMPS

UNKNOWN_CATEGORY = "unknown"
NO_PAYMENT_TYPE = "missing"

# Payment types that get a `has_<type>` flag column.
FLAGGED_PAYMENT_TYPES = ("voucher", "credit_card", "boleto", "debit_card")

REVIEW_RANK = rank_by(
    latest("review_answer_timestamp"),
    latest("review_creation_date"),
    smallest("review_id"),
    LINE_NO,
)


def observed_dates(df: DataFrame, *timestamp_columns: str) -> DataFrame:
    """Explode the timestamp columns into a single date column, `full_date`."""
    return df.selectExpr(
        f"explode(array({', '.join(f'date({column})' for column in timestamp_columns)})) AS full_date"
    )


def build_calendar(dates: DataFrame) -> DataFrame:
    """Return one row per distinct non-null `full_date`, with its calendar attributes."""
    return (
        dates.filter("full_date IS NOT NULL")
        .distinct()
        .withColumns(calendar_parts("full_date"))
    )


def build_date_dimension(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the date dimension from observed event and due dates. Gaps between dates aren't filled."""
    date_dfs = [
        observed_dates(orders.filter("order_id IS NOT NULL"), *ORDER_TIMESTAMPS),
        observed_dates(items, "shipping_limit_date"),
        observed_dates(reviews, "review_creation_date", "review_answer_timestamp"),
    ]
    return build_calendar(union_all(date_dfs))


def build_geolocation_dimension(points: DataFrame) -> DataFrame:
    """Return one row per zip prefix, with its most frequent normalized city and state and the centroid of its points.

    Points far outnumber distinct spellings, so they are pre-aggregated by spelling to normalize each only once.
    """
    aggregates = {
        "source_row_count": "count(1)",
        "latitude_sum": "sum(nanvl(geolocation_lat, NULL))",
        "latitude_count": "count(nanvl(geolocation_lat, NULL))",
        "longitude_sum": "sum(nanvl(geolocation_lng, NULL))",
        "longitude_count": "count(nanvl(geolocation_lng, NULL))",
    }
    raw_locations = (
        points.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix")
        .filter("zip_code_prefix IS NOT NULL")
        .groupBy("zip_code_prefix", "geolocation_city", "geolocation_state")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
    )
    candidates = (
        raw_locations.withColumns(
            {
                "city": fold("geolocation_city"),
                "state": normalize_code("geolocation_state"),
            }
        )
        .groupBy("zip_code_prefix", "city", "state")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in aggregates))
    )
    frequency_rank = rank_by("-source_row_count", smallest("city"), smallest("state"))
    locations = first_per_key(
        candidates,
        ["zip_code_prefix"],
        frequency_rank,
        {name: f"sum({name})" for name in aggregates},
    )
    return locations.selectExpr(
        "zip_code_prefix",
        "city",
        "state",
        "round(try_divide(latitude_sum, latitude_count), 6) AS latitude",
        "round(try_divide(longitude_sum, longitude_count), 6) AS longitude",
        "source_row_count",
    )


def clean_address(parties: DataFrame, role: str) -> DataFrame:
    """Normalize the city and state of customers or sellers. `role` is the column name prefix."""
    return parties.withColumns(
        {
            f"{role}_city": fold(f"{role}_city"),
            f"{role}_state": normalize_code(f"{role}_state"),
        }
    )


def build_party_dimension(parties: DataFrame, role: str) -> DataFrame:
    """Deduplicate customers or sellers, keeping the first exported row per ID, and normalize their addresses.

    Distinct city names are normalized once and joined back, because `fold` blocks predicate pushdown.
    """
    city_column = f"{role}_city"
    state_column = f"{role}_state"
    address_columns = [f"{role}_zip_code_prefix", city_column, state_column]
    deduplicated = first_per_key(
        parties.filter(f"{role}_id IS NOT NULL"),
        [f"{role}_id"],
        LINE_NO,
        apart=address_columns,
    )
    city_lookup = (
        parties.select(city_column).distinct().withColumn("cleaned", fold(city_column))
    )
    cleaned = lookup_join(deduplicated, city_lookup, city_column).withColumns(
        {city_column: col("cleaned"), state_column: normalize_code(state_column)}
    )
    return cleaned.select(*deduplicated.drop(LINE_NO).columns)


def build_party_dimension_for_full_scan(parties: DataFrame, role: str) -> DataFrame:
    """Build the same rows as `build_party_dimension`, normalizing inline to save a shuffle on full scans."""
    deduplicated = first_per_key(
        parties.filter(f"{role}_id IS NOT NULL"), [f"{role}_id"], LINE_NO
    )
    return clean_address(deduplicated.drop(LINE_NO), role)


def with_place(
    parties: DataFrame, role: str, locations: DataFrame, **taken: str
) -> DataFrame:
    """Join location columns on zip prefix, city and state. `taken` maps output names to columns of `locations`.

    A party is unmatched if its city isn't the most frequent one for its zip prefix. City and state are compared
    with null-safe equality.
    """
    keyed_parties = parties.selectExpr(
        "*",
        f"{role}_zip_code_prefix AS zip_code_prefix",
        f"struct({role}_city AS city, {role}_state AS state) AS town",
    )
    columns = [f"{column} AS {name}" for name, column in taken.items()]
    location_lookup = locations.selectExpr(
        "zip_code_prefix", "struct(city, state) AS town", *columns
    )
    return lookup_join(
        keyed_parties, location_lookup, ["zip_code_prefix", "town"]
    ).drop("zip_code_prefix", "town")


def build_product_dimension(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Deduplicate products, keeping the first exported row per ID, and add the English category and volume."""
    category_key = ["product_category_name"]
    deduplicated = first_per_key(
        products.filter("product_id IS NOT NULL"),
        ["product_id"],
        LINE_NO,
        apart=category_key,
    )
    translation_lookup = first_per_key(
        translations.fillna(UNKNOWN_CATEGORY, category_key), category_key, LINE_NO
    ).drop(LINE_NO)
    return lookup_join(
        deduplicated.fillna(UNKNOWN_CATEGORY, category_key),
        translation_lookup,
        category_key,
    ).selectExpr(
        "product_id",
        "product_category_name",
        f"coalesce(product_category_name_english, '{UNKNOWN_CATEGORY}') AS product_category_name_english",
        "product_name_lenght AS product_name_length",
        "product_description_lenght AS product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "try_cast(product_length_cm * product_height_cm * product_width_cm AS decimal(18,2)) AS product_volume_cm3",
    )


def build_payment_summary_dimension(
    orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate payments to one row per order to prevent fan-out when joining to order lines."""
    return with_payment_summary(orders.select("order_id"), payments)


def with_payment_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's payment counts, total and types.

    The primary type has the largest total, with ties broken by highest payment count and then alphabetically.
    Orders without payments get zeros and the type 'missing'. Payments with no matching order are dropped.
    """
    payments_by_type = (
        payments.filter("order_id IS NOT NULL")
        .withColumn("payment_type", fold("payment_type"))
        .groupBy("order_id", "payment_type")
        .agg(
            F.expr("count(1) AS payments"),
            F.expr("count(payment_sequential) AS numbered"),
            F.expr("max(payment_installments) AS installments"),
            F.expr("coalesce(sum(payment_value), 0) AS amount"),
        )
    )
    primary_type_rank = rank_by(
        "payment_type IS NULL", "-amount", "-payments", "payment_type"
    )
    aggregate_specs = {
        "payment_count": ("sum(numbered)", "0"),
        "payment_type_count": ("count(payment_type)", "0"),
        "primary_payment_type": (
            f"min_by(payment_type, {primary_type_rank})",
            f"'{NO_PAYMENT_TYPE}'",
        ),
        "max_payment_installments": ("max(installments)", "0"),
        "total_payment_value": ("CAST(sum(amount) AS decimal(38,2))", "0"),
        **{
            f"has_{payment_type}": (
                f"bool_or(payment_type = '{payment_type}')",
                "false",
            )
            for payment_type in FLAGGED_PAYMENT_TYPES
        },
    }
    summaries = payments_by_type.groupBy("order_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, (expr, _) in aggregate_specs.items())
    )
    return orders.join(summaries, "order_id", "left").selectExpr(
        *orders.columns,
        *(
            f"coalesce({name}, {default}) AS {name}"
            for name, (_, default) in aggregate_specs.items()
        ),
    )


def build_review_dimension(reviews: DataFrame) -> DataFrame:
    """Return each order's canonical (most recently answered) review and its total review count.

    `line_no` is retained so the canonical review can be updated incrementally as more reviews arrive.
    """
    valid_reviews = reviews.filter("order_id IS NOT NULL")
    comment_columns = ["review_comment_title", "review_comment_message"]
    canonical = first_per_key(
        valid_reviews,
        ["order_id"],
        REVIEW_RANK,
        {"review_count": "count(1)"},
        apart=comment_columns,
    )
    response_days = elapsed_days("review_creation_date", "review_answer_timestamp")
    return canonical.withColumn("review_response_days", response_days).selectExpr(
        f"* EXCEPT (review_count, {LINE_NO})",
        "review_count",
        "true AS is_canonical_review",
        LINE_NO,
    )
