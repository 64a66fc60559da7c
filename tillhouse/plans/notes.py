"""Market notes: curated research on product categories and customer states, ingested from JSON feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when

from tillhouse.functions.text import strip
from tillhouse.functions.variants import (
    is_json_object,
    json_elements,
    json_number,
    json_string,
    json_text,
    json_type,
    may_lose_precision,
    extract_raw_member,
)
from tillhouse.operators.frames import block_filter_pushdown
from tillhouse.operators.ranking import first_per_key, desc_integer, latest, rank_by
from tillhouse.sources.feeds import explode_feed_items

# The research tracks.
CATEGORY_TRACK = "product_category_market"
LOGISTICS_TRACK = "geographic_logistics"
DELIVERY_TRACK = "delivery_customer_experience"
TRACKS = (CATEGORY_TRACK, LOGISTICS_TRACK, DELIVERY_TRACK)

# Entity types that views join on, plus the legacy category entity type used by older feeds.
CATEGORY_ENTITY = "product_category"
STATE_ENTITY = "customer_state"
LEGACY_CATEGORY_ENTITY = "product_category_name_english"

# The fields of a feed item.
NOTE_KEY = ("intelligence_track", "entity_type", "entity_value", "search_query")
TEXT_FIELDS = (
    "market_summary",
    "target_customer_segment",
    "business_recommendation",
    "risk_or_challenge",
)
JSON_FIELDS = ("internal_metric_context", "source_titles", "source_urls")

NOTE_COLUMNS = (*NOTE_KEY, *TEXT_FIELDS, *JSON_FIELDS, "intelligence_date")
POSITION_COLUMNS = ("received_at", "feed_id", "item_no")
NOTE_RANK = rank_by(
    latest("received_at"), desc_integer("feed_id"), desc_integer("item_no")
)

IS_LEGACY = f"intelligence_track = '{CATEGORY_TRACK}' AND entity_type = '{LEGACY_CATEGORY_ENTITY}'"
_CURRENT_ENTITY_TYPE = f"IF({IS_LEGACY}, '{CATEGORY_ENTITY}', entity_type)"


def validate_items(feeds: DataFrame) -> DataFrame:
    """Parse and validate each feed item, returning its fields, a `verdict` and any `bad_fields`.

    The verdict is 'valid' or the first rule that the item fails. A feed without items yields one row with a null
    `item_no` and the verdict 'empty_feed' or 'unreadable_feed'. A JSON object with duplicate keys is an
    'unreadable_item'.
    """
    fields = (*NOTE_KEY, *TEXT_FIELDS, *JSON_FIELDS)
    extracted = explode_feed_items(feeds).selectExpr(
        "*", *(f"try_variant_get(item, '$.{name}') AS {name}_json" for name in fields)
    )
    parsed = extracted.withColumn(
        "has_rare_numbers", may_lose_precision("source")
    ).withColumns(
        {
            "is_object": is_json_object("item"),
            **{f"{name}_type": json_type(f"{name}_json") for name in NOTE_KEY},
            **{name: strip(json_string(f"{name}_json")) for name in NOTE_KEY},
            **{name: json_string(f"{name}_json") for name in TEXT_FIELDS},
            **{name: _extract_raw_json(name) for name in JSON_FIELDS},
        }
    )

    def build_field_checks(names: tuple[str, ...], failure_template: str) -> str:
        return ", ".join(
            f"IF({failure_template.format(name)}, '{name}', NULL)" for name in names
        )

    required_checks = build_field_checks(NOTE_KEY, "{0}_type = 'null' OR {0} = ''")
    container_checks = build_field_checks(
        JSON_FIELDS, "left({0}, 1) NOT IN ('[', '{{')"
    )
    string_checks = build_field_checks(NOTE_KEY, "{0}_type != 'string'")
    checked = parsed.selectExpr(
        "*",
        f"nullif(concat_ws(', ', {required_checks}), '') AS missing_fields",
        f"coalesce({container_checks}) AS not_container",
        f"coalesce({string_checks}) AS not_text",
    )
    verdict = f"""CASE
        WHEN NOT readable THEN 'unreadable_feed'
        WHEN item_no IS NULL THEN 'empty_feed'
        WHEN item IS NULL AND startswith(source, '{{') THEN 'unreadable_item'
        WHEN NOT is_object THEN 'not_object'
        WHEN missing_fields IS NOT NULL THEN 'missing_fields'
        WHEN not_container IS NOT NULL THEN 'not_container'
        WHEN not_text IS NOT NULL THEN 'not_text'
        WHEN intelligence_track NOT IN {TRACKS} THEN 'unknown_track'
        ELSE 'valid' END AS verdict"""
    bad_fields = "IF(is_object, coalesce(missing_fields, not_container, not_text), NULL) AS bad_fields"
    return block_filter_pushdown(
        checked.selectExpr(*POSITION_COLUMNS, verdict, bad_fields, *fields)
    )


def _extract_raw_json(name: str) -> Column:
    """Extract a field's JSON text without losing numeric precision, or null if it is missing or JSON null."""
    raw_json = when(
        col("has_rare_numbers"), nullif(extract_raw_member("source", name), lit("null"))
    )
    return coalesce(raw_json, json_text(f"{name}_json"))


def skipped_items(items: DataFrame) -> DataFrame:
    """Return the position and rejection reason of each invalid item and unreadable feed."""
    return items.filter("verdict NOT IN ('valid', 'empty_feed')").select(
        *POSITION_COLUMNS, "verdict", "bad_fields"
    )


def note_versions(items: DataFrame) -> DataFrame:
    """Return the valid items, mapping the legacy entity type to its current name."""
    return items.filter("verdict = 'valid'").withColumn(
        "entity_type", expr(_CURRENT_ENTITY_TYPE)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each note with its position, the note's first-seen date and its version count."""
    aggregations = {
        "intelligence_date": "date(min(received_at))",
        "version_count": "count(1)",
    }
    notes = first_per_key(
        versions, NOTE_KEY, NOTE_RANK, aggregations, apart=JSON_FIELDS
    )
    return notes.select(*NOTE_COLUMNS, *POSITION_COLUMNS, "version_count")


def build_note_dimension(feeds: DataFrame) -> DataFrame:
    """Build the note dimension, equivalent to loading all feeds in arrival order."""
    return get_latest_versions(note_versions(validate_items(feeds))).select(
        *NOTE_COLUMNS
    )


def migrate_legacy_entity_type(notes: DataFrame) -> DataFrame:
    """Migrate legacy notes to the current entity type, flagged `renamed`. On a key conflict, keep the existing note."""
    migrated = notes.withColumns(
        {"renamed": expr(IS_LEGACY), "entity_type": expr(_CURRENT_ENTITY_TYPE)}
    )
    return first_per_key(migrated, NOTE_KEY, "renamed").select(
        *notes.columns, "renamed"
    )


def filter_notes(notes: DataFrame, track: str, entity_type: str) -> DataFrame:
    return notes.filter(
        f"intelligence_track = '{track}' AND entity_type = '{entity_type}'"
    )


def explode_note_sources(notes: DataFrame) -> DataFrame:
    """Explode notes to one row per source, pairing titles and URLs by position, with the curator's recorded revenue."""
    parsed = notes.withColumns(
        {
            "title": json_elements("source_titles"),
            "url": json_elements("source_urls"),
            "revenue": expr(
                "try_variant_get(try_parse_json(internal_metric_context), '$.total_revenue')"
            ),
        }
    )
    sources = parsed.withColumn("noted_revenue", json_number("revenue")).selectExpr(
        *NOTE_KEY,
        "noted_revenue",
        "posexplode(arrays_zip(title, url)) AS (place, source)",
    )
    flattened = sources.withColumns(
        {
            "source_title": json_string("source.title"),
            "source_url": json_string("source.url"),
        }
    )
    return flattened.selectExpr(
        *NOTE_KEY,
        "place + 1 AS source_no",
        "source_title",
        "source_url",
        "noted_revenue",
    )
