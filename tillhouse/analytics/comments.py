"""Text analysis of review comments. No lexicon is used, so any language with word delimiters is supported."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, concat_ws, expr, lit, nullif

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.text import strip, words
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

# Soft-threshold each word's log ratio by this many standard errors, so the many neutral words get zero weight.
NOISE_THRESHOLD = 1.5


def tokenize_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return reviews with a title or message, adding distinct `words` and `is_low` (null for invalid scores)."""
    comment = concat_ws(" ", "review_comment_title", "review_comment_message")
    return reviews_df.filter(strip(comment) != "").withColumns(
        {
            "is_low": expr("IF(review_score BETWEEN 1 AND 5, review_score <= 2, NULL)"),
            "words": array_distinct(words(comment)),
        }
    )


def get_commented_reviews(reviews_df: DataFrame) -> DataFrame:
    """Tokenize reviews with a non-blank message and select the columns needed for training and scoring."""
    tokenized_df = tokenize_reviews(
        reviews_df.filter(strip("review_comment_message") != "")
    )
    return tokenized_df.select("order_id", "review_creation_date", "is_low", "words")


def compute_word_log_ratios(comments_df: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood ratio for low-score reviews versus other labelled reviews.

    `leaning` is the log ratio and `error` is its standard error. Both are null unless both classes are present.
    """
    labelled_df = comments_df.filter("is_low IS NOT NULL")
    low_score_share = labelled_df.selectExpr("avg(int(is_low))").scalar()
    word_counts_df = (
        labelled_df.selectExpr("is_low", "explode(words) AS word")
        .groupBy("word")
        .agg(
            expr("count_if(is_low) AS in_low"),
            expr("count_if(NOT is_low) AS in_others"),
        )
        .withColumn("share", nullif(nullif(low_score_share, lit(0.0)), lit(1.0)))
    )
    # Additive smoothing avoids zero counts: each word gets one pseudocount, split by class proportions.
    return word_counts_df.selectExpr(
        "word",
        "in_low",
        "in_others",
        "ln((in_low + share) / share) - ln((in_others + 1 - share) / (1 - share)) AS leaning",
        "sqrt(1 / ((in_low + in_others + 1) * share * (1 - share))) AS error",
    )


def score_low_review_probability(reviews_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict `low_probability` for commented reviews on or after `cutoff`, training on earlier labelled ones.

    Uses naive Bayes with weight shrinkage. Weights are joined from a DataFrame, so vocabulary size is not capped.
    They are summed as decimals, so identical texts get exactly the same score.
    """
    comments_df = get_commented_reviews(reviews_df).withColumn(
        "is_past", col("review_creation_date") < timestamp_ntz_literal(cutoff)
    )
    comments_df = checkpoint(comments_df.filter("is_past IS NOT NULL"))
    train_df = comments_df.filter("is_past")
    weight_expr = f"CAST(signum(leaning) * greatest(abs(leaning) - {NOISE_THRESHOLD} * error, 0) AS decimal(8,6)) AS weight"
    weights_df = (
        compute_word_log_ratios(train_df)
        .selectExpr("word", weight_expr)
        .filter("weight != 0")
    )
    prior_log_odds = train_df.selectExpr(
        "ln((count_if(is_low) + 1) / (count_if(NOT is_low) + 1))"
    ).scalar()
    scoring_words_df = comments_df.filter("NOT is_past").selectExpr(
        "order_id", "is_low", "explode_outer(words) AS word"
    )
    weight_sums_df = (
        lookup_join(scoring_words_df, weights_df, "word")
        .groupBy("order_id", "is_low")
        .agg(expr("sum(weight) AS evidence"))
    )
    return weight_sums_df.withColumn("prior", prior_log_odds).selectExpr(
        "order_id",
        "is_low",
        "1 / (1 + exp(-prior - coalesce(evidence, 0))) AS low_probability",
    )
