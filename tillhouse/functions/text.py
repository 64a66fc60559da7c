"""Text normalization for names and codes."""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    upper,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The four ASCII information separators are also stripped from both ends of names and codes.
STRIP_CHARS = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# Spark SQL has no Unicode normalization function, but it bundles ICU for collation support.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"
_COMBINING_MARKS_END = 0x20000


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Unlike `trim`, this covers tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_code(text: Column | str) -> Column:
    """Strip and uppercase a code, such as a state abbreviation."""
    return upper(btrim(text, lit(STRIP_CHARS)))


def fold(text: Column | str) -> Column:
    """Normalize text for comparison: strip, lowercase, decompose (NFKD) and remove combining marks."""
    lowercased = lower(btrim(text, lit(STRIP_CHARS)))
    decomposed = java_method(
        lit(_NORMALIZER_CLASS), lit("decompose"), lowercased, lit(True)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(
        has_non_ascii, regexp_replace(decomposed, _combining_marks_pattern(), "")
    ).otherwise(lowercased)


def words(text: Column | str) -> Column:
    """Normalize text with `fold` and tokenize it into an ordered array of words."""
    return regexp_extract_all(fold(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


@cache
def _combining_marks_pattern() -> str:
    """Build a regex matching marks with a nonzero combining class. Vowel signs with class 0 are not matched."""
    groups = groupby(
        range(_COMBINING_MARKS_END),
        key=lambda code_point: unicodedata.combining(chr(code_point)) > 0,
    )
    spans = (list(code_points) for is_combining, code_points in groups if is_combining)
    return (
        r"(?=\p{M})["
        + "".join(rf"\x{{{span[0]:x}}}-\x{{{span[-1]:x}}}" for span in spans)
        + "]"
    )
