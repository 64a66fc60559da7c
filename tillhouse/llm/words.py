"""Text helpers shared by all corpus operators. A word is a sequence of characters other than ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# In Spark regexes, \S is the complement of WHITESPACE_PATTERN and matches faster than a negated character class.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to one space; null becomes empty. The regex skips single spaces, the common case."""
    return regexp_replace(
        null_to_empty(text),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))",
        " ",
    )
