"""Read and parse JSON feeds, each a single document of the form `{"items": [...]}`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillhouse.functions.dates import to_utc_ntz
from tillhouse.functions.variants import extract_raw_elements, extract_raw_member

# Spark's JSON functions ignore trailing content after the first value. To detect it, wrap the payload in an envelope
# that ends with the payload's hash as a sentinel: the parser only reaches it if the payload is exactly one value.
_ENVELOPE_EXPR = """from_json(
    concat('{"parts":[', payload, ',{"items":[', xxhash64(payload), ']}]}'),
    'parts array<struct<items: array<string>>>, unreadable string',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647',
        'columnNameOfCorruptRecord', 'unreadable'))"""

_IS_VALID_ENVELOPE = """envelope.unreadable IS NULL AND size(envelope.parts) = 2
    AND get(envelope.parts, 1).items = array(string(seal))"""


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one feed per file. `feed_id` is a hash of the file name; `received_at` is its modification time in UTC."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_name").alias("feed_id"),
        to_utc_ntz("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("payload"),
    )


def explode_feed_items(feeds: DataFrame) -> DataFrame:
    """Explode each feed's `items` array into one row per element.

    Returns `feed_id`, `received_at`, `readable`, `item_no`, `source` (the element's JSON text) and `item` (the parsed
    variant). Elements are parsed independently, so one parse failure doesn't affect the others.

    A feed with no elements yields one row with a null `item_no`. `readable` is true only for a valid JSON object with
    an `items` array. Items are repartitioned so that a very large feed doesn't skew downstream stages.
    """
    parsed = feeds.selectExpr(
        "*", "xxhash64(payload) AS seal", f"{_ENVELOPE_EXPR} AS envelope"
    )
    with_items = parsed.selectExpr(
        "*",
        f"IF({_IS_VALID_ENVELOPE}, get(envelope.parts, 0).items, NULL) AS rewritten",
    )
    with_items = with_items.withColumn(
        "written", extract_raw_elements(extract_raw_member("payload", "items"))
    )
    sources_expr = "IF(size(written) = size(rewritten), written, rewritten)"
    flagged = with_items.selectExpr(
        "feed_id",
        "received_at",
        "rewritten IS NOT NULL AS readable",
        f"{sources_expr} AS sources",
    )
    items = flagged.selectExpr(
        "* EXCEPT (sources)", "posexplode_outer(sources) AS (place, source)"
    )
    numbered = items.selectExpr("* EXCEPT (place)", "place + 1 AS item_no").repartition(
        "feed_id", "item_no"
    )
    return numbered.selectExpr("*", "try_parse_json(source) AS item")
