"""Business measure definitions shared by all views and reports.

Every measure is an additive aggregate over order lines or a ratio of two, so reports can pre-aggregate, roll up and
divide last. Monetary sums are exact, division by zero returns null, and nothing is rounded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts_sql
from tillhouse.plans.star import ATTRIBUTES, Star
from tillhouse.plans.tables import DATE_ROLES

BASE_AGGREGATES = {
    "total_revenue": "sum(total_item_value)",
    "product_revenue": "sum(product_revenue)",
    "freight_revenue": "sum(freight_value)",
    # Additive only when each order belongs to one group: by date, status or customer, but not by product.
    "total_orders": "count(DISTINCT order_id)",
    "total_order_items": "count(1)",
    "late_delivery_count": "count_if(is_late)",
    **{
        f"{column}_{function}": f"{function}({column})"
        for column in (
            "review_score",
            "review_response_days",
            "delivery_days",
            "estimated_delivery_days",
            "delay_days",
        )
        for function in ("sum", "count")
    },
}
_MONETARY_AGGREGATES = ("total_revenue", "product_revenue", "freight_revenue")


class Measure(NamedTuple):
    """A base aggregate (`total`), optionally divided by another (`per`)."""

    description: str
    total: str
    per: str | None = None
    grain: str = "order item"

    @property
    def totals(self) -> tuple[str, ...]:
        return (self.total, self.per) if self.per else (self.total,)

    @property
    def formula(self) -> str:
        return " / ".join(BASE_AGGREGATES[aggregate] for aggregate in self.totals)

    def value(self, to_sql: Callable[[str], str] = str) -> str:
        """Return the measure's SQL. `to_sql` maps aggregate names to SQL, by default the columns of the same name."""
        if self.per:
            return (
                f"try_divide(double({to_sql(self.total)}), double({to_sql(self.per)}))"
            )
        return (
            f"CAST({to_sql(self.total)} AS decimal(38,2))"
            if self.total in _MONETARY_AGGREGATES
            else to_sql(self.total)
        )


def _mean_measure(column: str, description: str, grain: str = "order item") -> Measure:
    return Measure(description, f"{column}_sum", f"{column}_count", grain)


APPROVED_METRICS = {
    "total_revenue": Measure(
        "What the lines are worth, price and freight together.", "total_revenue"
    ),
    "product_revenue": Measure(
        "The prices of the lines, without freight.", "product_revenue"
    ),
    "freight_revenue": Measure("The freight charged for the lines.", "freight_revenue"),
    "total_orders": Measure(
        "Orders that have at least one line.", "total_orders", grain="order"
    ),
    "average_order_value": Measure(
        "Revenue per order, freight included.", "total_revenue", "total_orders", "order"
    ),
    "late_delivery_rate": Measure(
        "The share of all lines that arrived after their estimate. Undelivered lines count as not late.",
        "late_delivery_count",
        "total_order_items",
    ),
    "average_review_score": _mean_measure(
        "review_score",
        "The score of the order's canonical review, averaged over lines.",
        "order review",
    ),
    "average_delivery_days": _mean_measure(
        "delivery_days", "Calendar days from purchase to delivery, averaged over lines."
    ),
    "freight_ratio": Measure(
        "The part of the revenue that is freight.", "freight_revenue", "total_revenue"
    ),
}

MEASURES = APPROVED_METRICS | {
    "total_order_items": Measure("The number of lines.", "total_order_items"),
    "late_delivery_count": Measure(
        "Lines that arrived after their estimate.", "late_delivery_count"
    ),
    "average_estimated_delivery_days": _mean_measure(
        "estimated_delivery_days", "Calendar days from purchase to estimate."
    ),
    "average_delay_days": _mean_measure(
        "delay_days", "Calendar days from estimate to delivery; negative when early."
    ),
    "average_review_response_days": _mean_measure(
        "review_response_days", "Days until a review was answered.", "order review"
    ),
}

DEFAULT_DATE_ROLE = "purchase"


def approved_name(name: str) -> str:
    """Return `name` trimmed and lowercased, raising ValueError if it isn't an approved metric."""
    normalized_name = name.strip().lower()
    if normalized_name not in APPROVED_METRICS:
        raise ValueError(
            f"Unknown metric {name!r}. Valid metrics: {', '.join(sorted(APPROVED_METRICS))}"
        )
    return normalized_name


def explain_metric(name: str) -> dict[str, str]:
    """Return a metric's definition. The formula comes from the SQL that computes it, so the two stay in sync."""
    normalized_name = approved_name(name)
    metric = APPROVED_METRICS[normalized_name]
    return {
        "metric_name": normalized_name,
        "formula": metric.formula,
        "description": metric.description,
        "grain": metric.grain,
    }


def list_metrics() -> list[dict[str, str]]:
    return [explain_metric(name) for name in sorted(APPROVED_METRICS)]


def compute_metrics(
    star: Star,
    names: Sequence[str],
    by: Sequence[str] = (),
    where: Column | str | None = None,
    date_role: str = DEFAULT_DATE_ROLE,
) -> DataFrame:
    """Compute approved metrics grouped by the given attributes; see `summarize`."""
    if not names:
        raise ValueError(
            f"Name at least one metric. Valid metrics: {', '.join(sorted(APPROVED_METRICS))}"
        )
    return summarize(
        star, list(dict.fromkeys(map(approved_name, names))), by, where, date_role
    )


def summarize(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Column | str | None = None,
    date_role: str = DEFAULT_DATE_ROLE,
) -> DataFrame:
    """Compute measures over the lines matching `where`, grouped by the `by` attributes.

    Both arguments may reference line columns, dimension attributes, and calendar attributes of the `date_role`
    date. Only referenced dimensions are joined.
    """
    filter_tokens = _words(str(where))
    calendar_columns = {
        name: expr
        for name, expr in date_attributes(date_role).items()
        if name in by or name in filter_tokens
    }
    required_columns = [
        *(name for name in by if name not in calendar_columns),
        *sorted(filter_tokens & ATTRIBUTES),
        *get_input_columns(measures),
    ]
    if calendar_columns:
        lines = star.lines(
            *required_columns, DATE_ROLES[date_role].timestamp
        ).withColumns(calendar_columns)
    else:
        lines = star.lines(*required_columns)
    return aggregate_measures(
        lines if where is None else lines.filter(where), measures, by
    )


def summarize_by_date_role(
    star: Star, measures: Sequence[str], periods: Sequence[str]
) -> DataFrame:
    """Compute measures per calendar period for each of the five date roles in one pass over the lines.

    Lines are pre-aggregated by the periods of all five roles, so only aggregated rows are unpivoted by role.
    """
    lines = star.lines(
        *get_input_columns(measures), *(role.timestamp for role in DATE_ROLES.values())
    )
    period_keys = {
        f"{role}_{name}": expr
        for role in DATE_ROLES
        for name, expr in date_attributes(role).items()
        if name in periods
    }
    preaggregated = (
        lines.withColumns(period_keys)
        .groupBy(*period_keys)
        .agg(*line_aggregates(measures))
    )
    stack_args = ", ".join(
        f"'{role}', {', '.join(f'{role}_{name}' for name in periods)}"
        for role in DATE_ROLES
    )
    by = ["date_role", *periods]
    unpivoted = preaggregated.selectExpr(
        "*", f"stack({len(DATE_ROLES)}, {stack_args}) AS ({', '.join(by)})"
    )
    return finalize_measures(
        unpivoted.groupBy(*by).agg(*rollup_aggregates(measures)), measures, by
    )


def date_attributes(date_role: str) -> dict[str, Column]:
    """Derive calendar attribute columns from the date role's timestamp, which is cheaper than a join."""
    return {name: F.expr(formula) for name, formula in date_formulas(date_role).items()}


def date_formulas(date_role: str) -> dict[str, str]:
    """Return the SQL expressions for `date_attributes`."""
    if date_role not in DATE_ROLES:
        raise ValueError(
            f"Unknown date role {date_role!r}. Valid roles: {', '.join(DATE_ROLES)}"
        )
    date_expr = f"date({DATE_ROLES[date_role].timestamp})"
    return {
        "full_date": date_expr,
        "month_start_date": f"trunc({date_expr}, 'month')",
        **calendar_parts_sql(date_expr),
    }


def aggregate_measures(
    lines: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute measures over lines that already have the required columns."""
    return finalize_measures(
        lines.groupBy(*by).agg(*line_aggregates(measures)), measures, by
    )


def get_input_columns(measures: Iterable[str]) -> list[str]:
    """Return the line columns and dimension attributes referenced by the measures."""
    return sorted(_words(*(MEASURES[name].formula for name in measures)) & ATTRIBUTES)


def line_aggregates(measures: Iterable[str]) -> list[Column]:
    """Return the line-level aggregate expressions required by the measures."""
    return [
        F.expr(f"{BASE_AGGREGATES[aggregate]} AS {aggregate}")
        for aggregate in _required_aggregates(measures)
    ]


def rollup_aggregates(measures: Iterable[str]) -> list[Column]:
    """Return expressions that roll up the results of `line_aggregates` to a coarser grain."""
    return [
        F.expr(f"sum({aggregate}) AS {aggregate}")
        for aggregate in _required_aggregates(measures)
    ]


def finalize_measures(
    aggregated: DataFrame,
    measures: Iterable[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Select `passthrough_columns`, followed by the measures computed from their base aggregates."""
    return aggregated.selectExpr(
        *passthrough_columns,
        *(f"{MEASURES[name].value()} AS {name}" for name in measures),
    )


def _required_aggregates(measures: Iterable[str]) -> list[str]:
    return list(
        dict.fromkeys(
            aggregate for name in measures for aggregate in MEASURES[name].totals
        )
    )


def _words(*texts: str) -> set[str]:
    return set(re.findall(r"\w+", " ".join(texts).lower()))
