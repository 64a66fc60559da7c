"""Typed accessors for JSON stored as variants. A type mismatch returns null instead of coercing the value.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    lit,
    regexp_extract_all,
    try_element_at,
    when,
)

# Maximum nesting depth for raw JSON extraction. A limit is needed because Java regexes don't support recursion.
MAX_JSON_DEPTH = 32

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CONTAINER_PATTERN = (
    rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|' * MAX_JSON_DEPTH
    + "(?!)"
    + r")*+[\]}]" * MAX_JSON_DEPTH
)
_VALUE_PATTERN = rf"{_STRING_PATTERN}|{_CONTAINER_PATTERN}|[\w.+-]++"


def json_type(value: str) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'boolean', 'number' or 'null'. Missing values are 'null'."""
    return expr(f"""coalesce(try_element_at(
            map('OBJE', 'object', 'ARRA', 'array', 'STRI', 'string', 'BOOL', 'boolean', 'VOID', 'null'),
            coalesce(left(schema_of_variant({value}), 4), 'VOID')), 'number')""")


def is_json_object(value: str) -> Column:
    """Check whether the value is a JSON object. Much cheaper than `json_type`, which infers every member's schema."""
    return expr(f"try_cast({value} AS struct<>) IS NOT NULL")


def json_string(value: str) -> Column:
    """Return the unescaped value of a JSON string."""
    return expr(
        f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"
    )


def json_number(value: str) -> Column:
    """Return a JSON number as a double."""
    return when(json_type(value) == "number", expr(f"try_cast({value} AS double)"))


def json_text(value: str) -> Column:
    """Serialize a variant to JSON text, mapping JSON null to SQL null."""
    return expr(f"IF(is_variant_null({value}), NULL, to_json({value}))")


def json_elements(text: str) -> Column:
    """Parse a JSON array into an array of variants. Any other input returns an empty array."""
    return expr(
        f"coalesce(try_cast(try_parse_json({text}) AS array<variant>), array())"
    )


def may_lose_precision(text: str) -> Column:
    """Check whether JSON text may contain a number a variant would round: one with an exponent or too many digits."""
    return col(text).rlike(r"\d(?:[eE]|[\d.]{37})")


def extract_raw_member(text: Column | str, key: str) -> Column:
    """Extract the raw text of the value for `key` from a valid JSON object, using the last value for duplicate keys.

    Returns null if the key is written with escapes or nesting exceeds `MAX_JSON_DEPTH`. Callers should then fall back
    to a variant.
    """
    member_pattern = rf'\s*+[{{,]\s*+(?:"{key}"\s*+:\s*+({_VALUE_PATTERN})|{_STRING_PATTERN}\s*+:\s*+(?:{_VALUE_PATTERN}))'
    matches = array_remove(regexp_extract_all(text, lit(rf"\G{member_pattern}"), 1), "")
    return try_element_at(matches, lit(-1))


def extract_raw_elements(text: Column | str) -> Column:
    """Extract the raw text of each element from a valid JSON array."""
    return regexp_extract_all(text, lit(rf"\G\s*+[\[,]\s*+({_VALUE_PATTERN})"), 1)
