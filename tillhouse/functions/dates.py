"""Date utilities for timezone-naive timestamps. All functions are independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    replace,
    rpad,
    split_part,
    substring_index,
    unix_micros,
)

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, dropping any time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def calendar_parts(date_expr: str) -> dict[str, Column]:
    """Return the calendar attributes of a date, using ISO weeks (starting on Monday) but the calendar year."""
    return {
        name: expr(part_sql) for name, part_sql in calendar_parts_sql(date_expr).items()
    }


def calendar_parts_sql(date_expr: str) -> dict[str, str]:
    """Return the `calendar_parts` attributes as SQL expressions."""
    return {
        "year": f"smallint(year({date_expr}))",
        "quarter": f"smallint(quarter({date_expr}))",
        "month": f"smallint(month({date_expr}))",
        "month_name": f"element_at(array{tuple(MONTH_NAMES)}, month({date_expr}))",
        "day": f"smallint(day({date_expr}))",
        "day_of_week": f"smallint(weekday({date_expr}) + 1)",
        "day_name": f"element_at(array{tuple(DAY_NAMES)}, weekday({date_expr}) + 1)",
        "week_of_year": f"smallint(weekofyear({date_expr}))",
        "is_weekend": f"weekday({date_expr}) >= 5",
    }


def calendar_days_between(start: str, end: str) -> Column:
    """Return the signed number of calendar days from `start` to `end`, ignoring the time of day."""
    return expr(f"datediff(date({end}), date({start}))")


def elapsed_days(start: str, end: str) -> Column:
    """Return the 24-hour days from `start` to `end`, rounded down: 23 hours gives 0, and -1 hour gives -1."""
    elapsed = f"({end} - {start})"
    whole_days = f"extract(DAY FROM {elapsed})"
    return expr(f"{whole_days} - int({elapsed} < make_dt_interval({whole_days}))")


def elapsed_hours_sql(start: str, end: str) -> str:
    """Return a SQL expression for the signed, fractional hours from `start` to `end`."""
    return f"double(CAST({end} - {start} AS decimal(20,6))) / 3600"


def month_start_sql(timestamp: str) -> str:
    """Return a SQL expression that truncates a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def distinct_dates_sql(*timestamps: str) -> str:
    """Return a SQL aggregate listing each timestamp column's distinct ISO dates, separated by spaces.

    The result stays small because dates have low cardinality.
    """
    date_sets = ", ".join(f"collect_set(date({timestamp}))" for timestamp in timestamps)
    return f"array_join(CAST(concat({date_sets}) AS array<string>), ' ')"


def months_of(dates: Iterable[str]) -> set[str]:
    """Return the distinct month start dates for the given ISO dates."""
    return {f"{date[:-2]}01" for date in dates}


def date_filter_sql(column: str, dates: Iterable[str]) -> str:
    """Return a SQL predicate matching the ISO dates, using literals to enable static partition pruning."""
    date_literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
    return f"{column} IN ({date_literals})" if date_literals else "false"


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as `2023-01-31T08:05:00`, adding six fractional digits when nonzero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    fraction = nullif(split_part(text, lit("."), lit(2)), lit(""))
    padded = concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))
    return coalesce(padded, text)
