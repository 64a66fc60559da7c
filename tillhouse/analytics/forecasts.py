"""Delivery time and lateness forecasts, using features available at purchase time.

A linear regression predicts log delivery time from distance, delivery estimate, parcel and seasonal features. Its
residuals are averaged per destination state and per seller and joined as lookup tables, so model size does not grow
with seller cardinality. A logistic regression then predicts lateness from the predicted time and the estimate.

Both models train on orders purchased and delivered before the cutoff, and score orders purchased at or after it.
To avoid target leakage, a scored order's actual outcome is only passed through to the output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.delivery import ROUTE_COLUMNS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.geo import great_circle_km
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.star import Star
from tillhouse.session import checkpoint

# Pseudo-count that shrinks state and seller effects towards zero, to avoid overfitting groups with few orders.
PRIOR_ORDERS = 5
RIDGE_PENALTY = 1e-3

# Exponentiating a much larger value overflows a double.
_MAX_LOG_VALUE = 700

# The last digits depend on task completion order, so results are rounded to keep reruns reproducible.
_ROUNDING_DIGITS = 6


def _log1p_sql(expr: str) -> str:
    return f"log1p(greatest({expr}, 0))"


_FEATURES = {
    "distance": "coalesce(distance_km, 0) / 1000",
    "root_distance": "sqrt(coalesce(distance_km, 0) / 1000)",
    "no_distance": "double(distance_km IS NULL)",
    "within_state": "double(coalesce(is_within_state, false))",
    "log_estimate": _log1p_sql("estimated_delivery_days"),
    "log_estimate_without_distance": f"IF(distance_km IS NULL, {_log1p_sql('estimated_delivery_days')}, 0)",
    "log_weight": _log1p_sql("heaviest_g"),
    "no_weight": "double(heaviest_g IS NULL)",
    "log_freight": _log1p_sql("highest_freight"),
    "no_freight": "double(highest_freight IS NULL)",
    "log_lines": "log(line_count)",
    "several_sellers": "double(has_several_sellers)",
    "late_in_week": "double(weekday(date(order_purchase_timestamp)) >= 3)",
    "holiday_season": "double(month(order_purchase_timestamp) >= 11)",
}


def forecast_delivery_days(star: Star, cutoff: datetime) -> DataFrame:
    """Return `predicted_days` per order purchased at or after `cutoff`, with actual `delivery_days` if delivered."""
    orders = _build_order_features(star, cutoff)
    if orders.filter("is_training").isEmpty():
        predictions = orders.selectExpr("*", "0D AS log_days")
    else:
        predictions = _with_log_days(orders)
    days_sql = f"greatest(expm1(least(log_days, {_MAX_LOG_VALUE})), 0)"
    return predictions.filter("NOT is_training").selectExpr(
        "order_id",
        "delivery_days",
        f"round({days_sql}, {_ROUNDING_DIGITS}) AS predicted_days",
    )


def forecast_lateness(star: Star, cutoff: datetime) -> DataFrame:
    """Return `late_probability` per order purchased at or after `cutoff`, with actual `is_late` if delivered."""
    orders = _build_order_features(star, cutoff)
    late_rate = (
        orders.filter("is_training").selectExpr("avg(int(is_late))").first()[0] or 0
    )
    if late_rate in (0, 1):
        predictions = orders.selectExpr("*", f"{late_rate}D AS prediction")
    else:
        assembler = VectorAssembler(
            inputCols=["log_days", "log_estimate"], outputCol="features"
        )
        assembled = assembler.transform(_with_log_days(orders))
        features = checkpoint(
            assembled.select("order_id", "is_training", "is_late", "features")
        )
        training = features.filter("is_training").selectExpr(
            "features", "double(is_late) AS label"
        )
        predictions = (
            GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY)
            .fit(training)
            .transform(features)
        )
    return predictions.filter("NOT is_training").selectExpr(
        "order_id",
        "is_late",
        f"round(prediction, {_ROUNDING_DIGITS}) AS late_probability",
    )


def _build_order_features(star: Star, cutoff: datetime) -> DataFrame:
    """Build one feature row per training or scoring order. Multi-seller orders use the farthest seller."""
    outcome_cols = ["order_delivered_customer_date", "delivery_days", "is_late"]
    order_cols = [
        "order_id",
        "customer_state",
        "order_purchase_timestamp",
        "estimated_delivery_days",
        *outcome_cols,
    ]
    lines = star.lines(
        *order_cols,
        "seller_id",
        "seller_state",
        "product_weight_g",
        "freight_value",
        *ROUTE_COLUMNS,
    )
    agg_exprs = [
        "count(1) AS line_count",
        "max(distance_km) AS distance_km",
        "max_by(seller_id, struct(distance_km, seller_id)) AS seller_id",
        "min(seller_id) != max(seller_id) AS has_several_sellers",
        "bool_and(seller_state = customer_state) AS is_within_state",
        "max(product_weight_g) AS heaviest_g",
        "max(freight_value) AS highest_freight",
    ]
    orders = (
        lines.withColumn("distance_km", great_circle_km(*ROUTE_COLUMNS))
        .groupBy(*order_cols)
        .agg(*map(F.expr, agg_exprs))
        .withColumn("cutoff", timestamp_ntz_literal(cutoff))
        .filter(
            "order_purchase_timestamp >= cutoff OR order_delivered_customer_date < cutoff"
        )
    )
    return checkpoint(
        orders.selectExpr(
            "order_id",
            "customer_state",
            "seller_id",
            "order_purchase_timestamp < cutoff AS is_training",
            "delivery_days",
            "is_late",
            f"IF(order_purchase_timestamp < cutoff, {_log1p_sql('delivery_days')}, NULL) AS label",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
    )


def _with_log_days(orders: DataFrame) -> DataFrame:
    """Add `log_days`, the predicted log delivery time."""
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(orders)
    model = LinearRegression(regParam=RIDGE_PENALTY, predictionCol="log_days").fit(
        assembled.filter("is_training")
    )
    predictions = model.transform(assembled).drop("features")
    return _with_group_effect(
        _with_group_effect(predictions, "customer_state"), "seller_id"
    )


def _with_group_effect(orders: DataFrame, group_col: str) -> DataFrame:
    """Adjust `log_days` by the group's smoothed mean residual.

    Training orders use a leave-one-out mean to avoid target leakage.
    """
    residuals = orders.groupBy(group_col).agg(
        F.expr("sum(label - log_days) AS total"), F.expr("count(label) AS known")
    )
    leave_one_out_sum = "coalesce(total, 0) - coalesce(label - log_days, 0)"
    group_effect = f"({leave_one_out_sum}) / (coalesce(known, 0) - int(is_training) + {PRIOR_ORDERS})"
    return (
        lookup_join(orders, residuals, group_col)
        .withColumn("log_days", F.expr(f"log_days + {group_effect}"))
        .drop("total", "known")
    )
