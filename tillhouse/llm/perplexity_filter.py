"""A quality classifier that rejects documents with high perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, expr, log, struct

from tillhouse.llm.kneser_ney import ModelConfig, score_documents, train_model
from tillhouse.operators.joins import fits_broadcast, prefilter_by_batch_keys
from tillhouse.session import stored

# Log-perplexity is quantized to steps of 1/1000, which bounds the aggregation state of an exact quantile.
STEPS = 1000


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `docs` marked good and not toxic in `labels` (`doc_id`, `quality`, `toxic`). Nulls count as false."""
    trusted_ids = labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    if fits_broadcast(trusted_ids):
        return docs.join(broadcast(trusted_ids), "doc_id", "left_semi")
    # Training reads the texts on every pass, so materialize the join to avoid repeating the shuffle.
    return stored(
        prefilter_by_batch_keys(docs, trusted_ids, "doc_id").join(
            trusted_ids, "doc_id", "left_semi"
        ),
        "trusted",
    )


def classify_by_perplexity(
    docs: DataFrame,
    trusted_docs: DataFrame,
    quantile: float = 0.9,
    leeway: float = 3.0,
    plan: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Return each document's `lang`, `n_tokens` and `perplexity`, its language's `threshold`, and a `kept` flag.

    The threshold is the `quantile` of the perplexities of all texts in that language, and is inclusive. It is at least
    `leeway` times their median, so a language with no low-quality texts doesn't lose its most unusual ones.

    Texts with no words are rejected and don't affect the threshold. If a language has no trusted text, perplexity and
    threshold are null and its texts are kept. A null language is treated as a separate language. Rows with the same id
    form one document, assigned the language that sorts first. Rows with a null id and extra columns are ignored.
    """
    scores = score_documents(docs, train_model(trusted_docs, plan), plan)
    languages = docs.groupBy("doc_id").agg(F.min(struct("lang")).alias("language"))
    scores = stored(scores.join(languages, "doc_id"), "scores").withColumn(
        "step", ceil(STEPS * log("perplexity"))
    )
    quantile_sql, median_sql = (
        f"percentile_disc({q}) WITHIN GROUP (ORDER BY step)" for q in (quantile, 0.5)
    )
    threshold_step = expr(
        f"greatest({quantile_sql}, {median_sql} + {STEPS} * ln({leeway})) AS last_step"
    )
    thresholds = stored(
        scores.filter("n_tokens > 1").groupBy("language").agg(threshold_step),
        "thresholds",
    )
    return scores.join(thresholds, "language", "left").selectExpr(
        "doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        f"exp(last_step / {STEPS}) AS threshold",
        "n_tokens > 1 AND coalesce(step <= last_step, true) AS kept",
    )
