"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, expr, xxhash64

from tillhouse.operators.frames import quoted

BROADCAST_BYTES = 64 << 20

# The Bloom filter is a table of 64-bit words. Each key sets a few bits in one word, for about 1% false positives.
KEYS_PER_WORD = 5
BITS_PER_KEY = 5
WORD_ROW_BYTES = 24

# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = {"string", "int", "bigint", "date"}


class DuplicateKeyError(ValueError):
    """Raised when a table that requires unique keys contains duplicates."""


def require_unique(
    table: DataFrame, keys: Sequence[str], table_name: str = "the lookup table"
) -> None:
    """Raise `DuplicateKeyError` if any non-null key is duplicated, even if nothing references it.

    Key hashes are checked first, so the full keys are shuffled only if a duplicate hash is found.
    """
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    if (
        table.filter(keys_not_null)
        .groupBy(xxhash64(*keys))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return
    duplicate = (
        table.filter(keys_not_null).groupBy(*keys).count().filter("count > 1").first()
    )
    if duplicate is not None:
        key = ", ".join(f"{key}={duplicate[key]!r}" for key in keys)
        raise DuplicateKeyError(
            f"{key} is on {duplicate['count']} rows of {table_name}."
        )


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for AQE skew join optimization. Null keys never match.

    No join hints are used: Spark broadcasts a side if it is small enough, and otherwise shuffles both and splits skewed
    partitions. Splitting requires both sides to read directly from a shuffle, which Spark omits for a table that was
    just grouped by the join key. The table's keys are therefore wrapped in a no-op expression that the optimizer cannot
    simplify, at the cost of an extra shuffle of the smaller side. This is unnecessary for a table read from files:
    use a regular join instead, so that filters on the key are pushed down to both scans.
    """
    select_exprs = [
        f"greatest({name}, {name}) AS {name}" if column in keys else name
        for column, name in zip(table.columns, map(quoted, table.columns))
    ]
    return rows.join(table.selectExpr(*select_exprs), list(keys), how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    validate: bool = False,
) -> DataFrame:
    """Join `rows` to a `table` with unique keys. With `validate`, duplicate keys raise instead of causing fan-out."""
    keys = [on] if isinstance(on, str) else on
    if validate:
        require_unique(table, keys)
    return skew_aware_join(rows, table, keys, how)


def fits_broadcast(keys: DataFrame) -> bool:
    """Estimate the size of a DataFrame of keys and return whether it is small enough to broadcast."""
    row_bytes = " + ".join(
        f"16 + coalesce(octet_length(string({quoted(column)})), 0)"
        for column in keys.columns
    )
    return (
        keys.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Estimate the size of a lookup table of strings and numbers, and add a broadcast hint if it is small enough.

    Without the hint, Spark only learns the size after it has also shuffled the other side of the join.
    """
    string_sizes = (
        f"coalesce(octet_length({quoted(column)}), 0)"
        for column, dtype in table.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([f"{8 + 8 * len(table.columns)}L", *string_sizes])
    total_bytes = table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return broadcast(table) if total_bytes <= BROADCAST_BYTES else table


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Prefilter a large table before joining it to a batch, dropping rows that cannot match as they are scanned.

    If the batch keys are too large to broadcast, a Bloom filter is broadcast and the later join drops false positives.
    """
    keys = batch.select(*key)
    return (
        table.join(broadcast(keys), list(key), "left_semi")
        if fits_broadcast(keys)
        else _approximate_key_filter(table, keys)
    )


def _approximate_key_filter(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of `keys`, allowing false positives. Keep all rows if no broadcastable filter would help."""
    if (
        table.select(*keys.columns).dtypes != keys.dtypes
        or not {dtype for _, dtype in keys.dtypes} <= _HASHED_TYPES
    ):
        return table
    key_hash = f"xxhash64({', '.join(map(quoted, keys.columns))})"
    num_keys = keys.selectExpr(f"approx_count_distinct({key_hash})").first()[0]
    num_words = min(num_keys // KEYS_PER_WORD + 1, BROADCAST_BYTES // WORD_ROW_BYTES)
    if num_keys * BITS_PER_KEY >= 2 * 64 * num_words:
        return table
    word_index = expr(
        f"shiftrightunsigned({key_hash}, {6 * BITS_PER_KEY}) % {num_words}"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (bloom_filter["_word"] == word_index) & (
        bitmask.bitwiseAND(bitwise_not(bloom_filter["_bits"])) == 0
    )
    return table.join(broadcast(bloom_filter), might_contain, "left_semi")


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in `other`. Both sides may contain duplicate keys."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is null or does not exist in `other`."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti")
