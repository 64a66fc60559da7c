"""Parse exported strings into typed values. Malformed input becomes null instead of raising an error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_like,
    regexp_replace,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?\d+(\.\d+)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?"

# Full exports may also contain scientific notation, and timestamps without seconds or with a UTC offset.
_LENIENT_NUMBER_PATTERN = rf"{_DECIMAL_PATTERN}([eE][+-]?\d+)?"
_LENIENT_TIMESTAMP_PATTERN = r"\A(.{10}[ T]\d\d:\d\d)((?::\d\d(?:\.\d+)?)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"

# A leading digit this far from the decimal point, in either direction, is out of range for every exact numeric type.
_MAX_DECIMAL_SHIFT = 40


def null_if_missing(field: str) -> Column:
    """Replace `NULL_TOKENS` with null in `field`, a column name or SQL expression."""
    return expr(f"IF({field} IN {NULL_TOKENS}, NULL, {field})")


def parse(text: Column | str, data_type: DataType) -> Column:
    """Parse text as `data_type`. Surrounding spaces are trimmed unless the target type is string."""
    if isinstance(data_type, StringType):
        return col(text) if isinstance(text, str) else text
    trimmed = trim(text)
    if isinstance(data_type, IntegralType):
        return _when_matches(trimmed, _INTEGER_PATTERN, trimmed).try_cast(
            data_type.simpleString()
        )
    if isinstance(data_type, TimestampNTZType):
        return _when_matches(trimmed, _TIMESTAMP_PATTERN, trimmed).try_cast(
            data_type.simpleString()
        )
    if isinstance(data_type, DecimalType):
        return _when_matches(
            trimmed, _DECIMAL_PATTERN, _round_half_even(trimmed, data_type.scale)
        ).try_cast(data_type.simpleString())
    return trimmed.try_cast(data_type.simpleString())


def parse_leniently(text: Column | str, data_type: DataType) -> Column:
    """Like `parse`, but also accept scientific notation, integers written as `40.0`, and timestamps without seconds.

    A trailing `Z` or UTC offset is dropped, not applied, because exports contain local wall-clock times.
    """
    if isinstance(data_type, StringType):
        return parse(text, data_type)
    trimmed = trim(text)
    if isinstance(data_type, TimestampNTZType):
        local_timestamp = regexp_replace(trimmed, _LENIENT_TIMESTAMP_PATTERN, "$1$2")
        return parse(
            regexp_replace(local_timestamp, r"\A.{11}\d\d:\d\d\z", "$0:00"), data_type
        )
    number = _when_matches(trimmed, _LENIENT_NUMBER_PATTERN, trimmed)
    if not isinstance(data_type, IntegralType | DecimalType):
        return when(
            F.abs(number.try_cast("double")) < float("inf"), number.try_cast("double")
        )
    decimal_text = when(
        trimmed.rlike("[eE]"), _evaluate_once(number, _expand_exponent)
    ).otherwise(trimmed)
    if isinstance(data_type, IntegralType):
        decimal_text = regexp_replace(decimal_text, r"(?<=\d)\.0+\z", "")
    return _evaluate_once(decimal_text, lambda value: parse(value, data_type))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _expand_exponent(number: Column) -> Column:
    """Expand scientific notation by shifting the decimal point, since multiplying could lose precision."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, r"([+-]?)(\d+)\.?(\d*)[eE](.+)", group)
        for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    integer_digit_count = (
        length(digits) - length(fraction) + exponent.try_cast("double")
    )
    point_index = (
        greatest(
            least(integer_digit_count, lit(_MAX_DECIMAL_SHIFT)),
            lit(1 - _MAX_DECIMAL_SHIFT),
        )
        + _MAX_DECIMAL_SHIFT
    )
    padded = concat(
        lit("0" * _MAX_DECIMAL_SHIFT), digits, lit("0" * (_MAX_DECIMAL_SHIFT + 1))
    )
    return concat(sign, overlay(padded, lit("."), point_index.cast("int") + 1, 0))


def _when_matches(text: Column, pattern: str, value: Column) -> Column:
    return when(regexp_like(text, lit(rf"\A{pattern}\z")), value)


def _round_half_even(number: Column, scale: int) -> Column:
    """Round a decimal string of any length using half-even (banker's) rounding.

    Digits after the rounding digit matter only if any of them is nonzero. In that case they are replaced with a
    single 1 (a sticky digit), which keeps the cast exact and avoids double rounding near a tie.
    """
    truncated = regexp_replace(
        number, rf"(?<kept>\.\d{{{scale + 1}}})0*+[1-9]\d*", "${kept}1"
    )
    return bround(truncated.try_cast(f"decimal(37,{scale + 2})"), scale)
