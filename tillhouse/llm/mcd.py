"""Minimum-covariance-determinant estimates for many groups at once, in SQL functions alone.

The estimate is the mean and covariance of the share of a group's points whose covariance has the least determinant.
It is found by the concentration steps of Rousseeuw and Van Driessen (1999), from two deterministic starts, and is
then reweighted. A fixed diagonal is added to each covariance, as in Boudt et al. (2020), so a coordinate on which
most points agree exactly doesn't make it singular.

A step is one aggregation over all points. They are summed by narrow bands of distance before the shuffle, and the
nearest share is taken from these bands, so no group is ever sorted or gathered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    log2,
    min_by,
    percentile,
    rint,
    struct,
)

from tillhouse.llm.frames import settings
from tillhouse.session import FORCE_SKEW_JOIN, stored

BANDS_PER_DOUBLING = 32
REWEIGHTING_QUANTILE = 0.975

# Steps end once no log-determinant falls by more than this.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 50


def fit_estimates(
    points: DataFrame, floors: Sequence[float], support: float = 0.5
) -> DataFrame:
    """For each `cohort` of the vectors in `point`: its robust `center`, and the inverse covariance as `precision`.

    `floors` gives each coordinate's least standard deviation. `support` is the share of a cohort that the raw estimate
    rests on; the rest may be anywhere. Matrices are arrays in row order.
    """
    # Where estimates are too many to broadcast, a large cohort must be split although it is aggregated next.
    with settings(points.sparkSession, {FORCE_SKEW_JOIN: "true"}):
        return _fit_mcd(points, floors, support)


def _fit_mcd(points: DataFrame, floors: Sequence[float], support: float) -> DataFrame:
    size = len(floors)
    estimates = stored(_starts(points, floors), "estimates")
    for _ in range(MAX_ITERATIONS):
        improved = stored(
            _run_concentration_step(points, estimates, floors, support), "estimates"
        )
        both = improved.join(
            estimates.selectExpr("cohort", "start", "log_det AS before"),
            ["cohort", "start"],
        )
        estimates = improved
        if both.filter(
            F.abs(col("before") - col("log_det")) > CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    least = min_by(
        struct("center", "precision"), struct(F.round("log_det", 9), "start")
    )
    raw = stored(
        estimates.groupBy("cohort").agg(least.alias("best")).select("cohort", "best.*"),
        "estimates",
    )
    inliers = points.join(raw, "cohort").filter(
        squared_mahalanobis_distance(size)
        <= chi_square_quantile(REWEIGHTING_QUANTILE, size)
    )
    sums = inliers.groupBy("cohort").agg(*_moment_sums(size))
    return stored(
        _estimate_from_moments(sums, ["cohort"], floors, REWEIGHTING_QUANTILE),
        "estimates",
    )


def squared_mahalanobis_distance(size: int) -> Column:
    """The squared Mahalanobis distance of `point` from `center` under `precision`."""
    terms = (
        f"{1 + (i != j)} * precision[{i * size + j}] * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    return expr(" + ".join(terms))


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _starts(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """The classical estimate, and one from each coordinate's quartiles.

    Quartiles are taken on a grid of a sixteenth of the floor, which bounds the aggregate's state and makes it exact.
    """
    size = len(floors)
    quartiles = [
        percentile(
            rint(col("point")[i] / floor * 16) * floor / 16, [0.25, 0.5, 0.75]
        ).alias(f"quartiles_{i}")
        for i, floor in enumerate(floors)
    ]
    summary = stored(
        points.groupBy("cohort").agg(*_moment_sums(size), *quartiles), "summary"
    )
    diagonal = (
        (
            expr(f"pow((quartiles_{i}[2] - quartiles_{i}[0]) / 1.349, 2)")
            + floors[i] ** 2
            if i == j
            else lit(0.0)
        )
        for i, j in product(range(size), repeat=2)
    )
    medians = array(*(col(f"quartiles_{i}")[1] for i in range(size)))
    by_quartiles = _build_estimate(summary, ["cohort"], medians, array(*diagonal), size)
    classical = _estimate_from_moments(summary, ["cohort"], floors, 1.0)
    return by_quartiles.withColumn("start", lit(0)).union(
        classical.withColumn("start", lit(1))
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Estimate anew from the nearest points. The band in which the support ends counts in part, so ties are fair."""
    size, keys = len(floors), ["cohort", "start"]
    band = F.floor(
        BANDS_PER_DOUBLING * log2(squared_mahalanobis_distance(size) + 0.01)
    ).alias("band")
    bands = (
        points.join(estimates, "cohort").groupBy(*keys, band).agg(*_moment_sums(size))
    )
    whole = Window.partitionBy(*keys)
    room = support * F.sum("n").over(whole) - (
        F.sum("n").over(whole.orderBy("band")) - col("n")
    )
    bands = bands.withColumn("weight", F.least(room / col("n"), lit(1.0))).filter(
        "weight > 0"
    )
    sums = bands.groupBy(*keys).agg(
        *(
            F.sum(col(name) * col("weight")).alias(name)
            for name in _moment_expressions(size)
        )
    )
    return _estimate_from_moments(sums, keys, floors, support)


def _moment_expressions(size: int) -> dict[str, str]:
    firsts = {f"sum_{i}": f"point[{i}]" for i in range(size)}
    seconds = {
        f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(range(size), 2)
    }
    return {"n": "1D", **firsts, **seconds}


def _moment_sums(size: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(size).items()
    ]


def _estimate_from_moments(
    sums: DataFrame, keys: Sequence[str], floors: Sequence[float], share: float
) -> DataFrame:
    """The estimate from the moments of the innermost `share`, widened to what a whole normal cloud would give."""
    size = len(floors)
    widening = (
        share / chi_square_cdf(chi_square_quantile(share, size), size + 2)
        if share < 1
        else 1.0
    )
    cells = (
        f"{widening}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {floors[i] ** 2 * (i == j)}D"
        for i, j in product(range(size), repeat=2)
    )
    center = array(*(expr(f"sum_{i} / n") for i in range(size)))
    return _build_estimate(sums, keys, center, expr(f"array({', '.join(cells)})"), size)


def _build_estimate(
    rows: DataFrame, keys: Sequence[str], center: Column, covariance: Column, size: int
) -> DataFrame:
    """Invert the covariance by Gauss-Jordan elimination, whose pivots multiply to the determinant."""
    row = f"int(at div {size})"
    column = f"(at % {size})"
    pivot = f"done.cells[k * {size + 1}]"
    inverted = f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', covariance, 'log_det', 0D),
            (done, k) -> named_struct(
                'cells', transform(done.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / cell
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - done.cells[{row} * {size} + k] * done.cells[k * {size} + {column}] / {pivot}
                END),
                'log_det', done.log_det + ln({pivot})))
    """
    rows = rows.select(*keys, center.alias("center"), covariance.alias("covariance"))
    rows = rows.withColumn("inverted", expr(inverted))
    return rows.selectExpr(
        *keys, "center", "inverted.cells AS precision", "inverted.log_det"
    )
