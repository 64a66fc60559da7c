"""Adaptive quality filtering: reject documents that are statistical outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from tillhouse.llm.frames import hash_join_narrow
from tillhouse.llm.mcd import (
    chi_square_quantile,
    fit_estimates,
    squared_mahalanobis_distance,
)
from tillhouse.llm.text_statistics import text_statistics
from tillhouse.operators.frames import quoted
from tillhouse.session import stored

# Feature expressions and their minimum standard deviations. Log and arcsine transforms make the features roughly
# normal. The minimum prevents false outliers on near-constant features, e.g. one symbol where most texts have none.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


@dataclass(frozen=True)
class QualityRules:
    """`support` is the assumed inlier fraction; `confidence` is the fraction of normally distributed data to keep."""

    least_words: int = 50
    most_repeat_percent: int = 50
    support: float = 0.5
    confidence: float = 0.999
    least_peers: int = 20


def classify_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `text_statistics` and a `kept` flag for each row of `docs` (`doc_id`, `text`, `lang`, `source`).

    Texts that are too short or too repetitive are flagged `base_failed`. The rest are used to fit a minimum covariance
    determinant estimate per language and source, and are rejected if their Mahalanobis `distance` from it exceeds the
    chi-square cutoff. A source with fewer than `least_peers` such texts in a language falls back to the estimate for
    the whole language. If the language is also too small, `distance` is null and the text is kept.

    A null text is treated as empty, so it fails. A null language or source is a distinct value. Ids are only passed
    through, so rows with null ids and duplicate rows are all classified. Identical feature vectors are treated the
    same. Extra columns are ignored.
    """
    stats = text_statistics(
        docs.withColumn("peers", struct("lang", "source")), "doc_id", "peers"
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * col(
        "n_words"
    )
    stats = stored(stats, "counts").withColumn(
        "base_failed", (col("n_words") < rules.least_words) | is_repetitive
    )
    stats = stats.withColumn(
        "point", when(~col("base_failed"), array(*map(expr, FEATURES)))
    )
    valid_docs = stats.filter("NOT base_failed")

    cohorts = stored(_assign_cohorts(valid_docs, rules.least_peers), "cohorts")
    points = stored(
        valid_docs.join(cohorts, "peers").select(
            explode("informs").alias("cohort"), "point"
        ),
        "points",
    )
    estimates = fit_estimates(points, list(FEATURES.values()), rules.support)
    group_estimates = stored(
        cohorts.join(estimates, "cohort").select("peers", "center", "precision"),
        "yardsticks",
    )

    max_distance = chi_square_quantile(rules.confidence, len(FEATURES)) ** 0.5
    return (
        stats.join(group_estimates, "peers", "left")
        .withColumn(
            "distance",
            F.round(sqrt(F.abs(squared_mahalanobis_distance(len(FEATURES)))), 6),
        )
        .withColumn(
            "kept",
            ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True)),
        )
        .drop("peers", "point", "center", "precision")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the full rows that pass `classify_by_quality`, dropping every row with a null or rejected id."""
    docs = docs.filter("doc_id IS NOT NULL")
    rejected_ids = stored(
        classify_by_quality(docs, rules).filter("NOT kept").select("doc_id").distinct(),
        "rejected",
    )
    return hash_join_narrow(docs, rejected_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def _assign_cohorts(valid_docs: DataFrame, min_size: int) -> DataFrame:
    """Map each language and source to the `cohort` it is scored against and the cohorts it helps fit (`informs`)."""

    def build_cohort_key(source: Column, pooled: bool) -> Column:
        return struct("peers.lang", source.alias("source"), lit(pooled).alias("pooled"))

    source_key = build_cohort_key(col("peers.source"), False)
    lang_key = build_cohort_key(lit(None), True)
    lang_window = Window.partitionBy("peers.lang")
    has_min_size = col("count") >= min_size
    should_pool = (F.min("count").over(lang_window) < min_size) & (
        F.sum("count").over(lang_window) >= min_size
    )
    fit_cohorts = array_compact(
        array(when(has_min_size, source_key), when(col("pools"), lang_key))
    )
    sizes = valid_docs.groupBy("peers").count().withColumn("pools", should_pool)
    return sizes.select(
        "peers",
        when(has_min_size, source_key).otherwise(lang_key).alias("cohort"),
        fit_cohorts.alias("informs"),
    )
