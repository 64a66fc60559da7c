"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language, stored as a table.

With c an n-gram's count (below the highest order, its continuation count) and D one of three discounts,

    P(word | context) = (c - D(c)) / total(context) + backoff(context) * P(word | shorter context)

The recursion ends in a uniform distribution over the vocabulary plus one unknown token. Storing a weight for every
n-gram would take several times the space of the corpus, so the model has two components:

* The *trunk* holds the unigrams and the n-grams of hot contexts, which span multiple shards. Its log probability is a
  sum of one `weight` per observed context and one per observed n-gram. Documents are joined to these rows.
* A *branch* holds a shard's remaining n-grams as counts. Its probabilities are computed in the task that scores that
  shard's n-grams, and only some of the shards are on disk at a time.

Each text is treated as one sentence of unnormalised words between start and end tokens. An n-gram's discounted count
c - D(c) is used only if that of its lower-order n-gram is also positive. In a very small corpus the third discount can
be 3, which can leave a discounted count of zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, forall, lit, log2, when

from tillhouse.llm.frames import settings
from tillhouse.llm.gram_blocks import LANG, TAG, WORD
from tillhouse.llm.gram_shards import (
    Sharding,
    compute_context_keys,
    estimate_frequencies,
    select_frequent_words,
    factorize_keys,
    broadcast_codebook,
    tag_texts,
)
from tillhouse.operators.frames import create_small_dataframe, union_all
from tillhouse.session import stored, workspace

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

PASS_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text and block rows are large. With default batch sizes a task holds thousands, with on-heap and off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@dataclass(frozen=True)
class ModelConfig:
    """Configuration for model training and scoring.

    * `order`: the maximum n-gram length, in words.
    * `least_count`: n-grams of two or more words with a lower count are pruned, and their probability mass goes to the
      backoff. They still contribute to totals, discounts and lower orders. A value of 2 prevents a training document
      from being scored on its own unique phrases.
    * `passes`: the number of sequential counting passes, which divides peak shuffle space. Scoring shuffles all
      documents and runs this many passes for every two words of context.
    * `common_grams`: the maximum number of the most frequent trunk rows to broadcast, at 24 bytes each. These are the
      hot join keys, and are looked up before the shuffle.
    * `shard_words`: the approximate number of training words a task holds at once. A context with more occurrences is
      treated as hot (`crowded`).

    The last three don't affect the results.
    """

    order: int = 2
    least_count: int = 2
    passes: int = 3
    common_grams: int = 1 << 19
    shard_words: int = 1 << 18


def train_model(train_docs: DataFrame, plan: ModelConfig = ModelConfig()) -> DataFrame:
    """Train on all of `train_docs` (`text`, `lang`), returning rows of `kind` layout, code, discounts, trunk, branch.

    Branch rows are recomputed from `train_docs` on every read, so save the table if it must outlive that data.
    Null text is treated as empty, a null language is treated as a separate language, and rows are not deduplicated.
    """
    spark = train_docs.sparkSession
    texts = tag_texts(train_docs, lit(1))
    num_parts = plan.passes * max(1, plan.order // 2)
    with workspace(spark, "training") as folder, settings(spark, PASS_CONF):
        frequencies = stored(
            estimate_frequencies(texts, plan.order, plan.shard_words), "uses", folder
        )
        codebook = stored(select_frequent_words(frequencies), "codes")
        min_shards = num_parts * spark.sparkContext.defaultParallelism
        sharding = Sharding.balanced(
            frequencies, codebook, plan.order, plan.shard_words, min_shards
        )
        blocks_by_pass = (
            sharding.blocks(texts, part, plan.passes, add_tags=True)
            for part in range(plan.passes)
        )
        shard_counts = union_all(
            [
                stored(_compute_shard_counts(blocks, sharding), "grams", folder)
                for blocks in blocks_by_pass
            ]
        )
        trunk_counts = _compute_trunk_counts(
            shard_counts.filter("word IS NOT NULL"), folder
        )
        counts_of_counts = [
            shard_counts.filter("word IS NULL"),
            *(ngrams.withColumn("count", lit(1)) for ngrams in trunk_counts),
        ]
        discounts = stored(
            _estimate_discounts(union_all(counts_of_counts)), "discounts"
        )
        trunk, lower_order = [], None
        for order, ngrams in enumerate(trunk_counts, 1):
            contexts, lower_order = _interpolate_order(
                ngrams,
                order,
                discounts,
                lower_order,
                plan.least_count if order > 1 else 1,
            )
            trunk += [contexts, lower_order]

    layout = (
        sharding.shards,
        num_parts,
        sharding.crowded.to_numpy().view(np.int64).tolist(),
    )
    branches = (
        sharding.blocks(texts, n, num_parts, add_tags=True).withColumn("part", lit(n))
        for n in range(num_parts)
    )
    components = {
        "layout": create_small_dataframe(
            spark, [layout], "shards long, parts long, crowded array<long>"
        ),
        "code": codebook,
        "discounts": discounts,
        "trunk": union_all(trunk),
        "branch": union_all(branches),
    }
    return union_all(
        df.withColumn("kind", lit(kind)) for kind, df in components.items()
    )


def score_documents(
    docs: DataFrame, model: DataFrame, plan: ModelConfig = ModelConfig()
) -> DataFrame:
    """Return `n_tokens` and `perplexity` per `doc_id` of `docs` (`doc_id`, `text`, `lang`), using its language's model.

    Perplexity is null for a language without a model. Empty or null text is scored on its end token alone. Rows with
    the same id are scored together. Rows with a null id and any extra columns are ignored.
    """
    spark = docs.sparkSession
    texts = tag_texts(docs.filter("doc_id IS NOT NULL"), col("doc_id"))
    num_shards, num_parts, hot_contexts = (
        model.filter("kind = 'layout'").select("shards", "parts", "crowded").first()
    )
    sharding = Sharding(
        plan.order,
        num_shards,
        _build_key_index(hot_contexts),
        broadcast_codebook(model.filter("kind = 'code'")),
    )
    frequent, rare = _split_by_frequency(
        model.filter("kind = 'trunk'"), plan.common_grams
    )
    shared = spark.sparkContext.broadcast(
        _SharedModelState.of(model.filter("kind = 'discounts'"), frequent, plan.order)
    )

    def score_shard(
        train_ngrams: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        branch = _build_branch(train_ngrams, sharding, shared.value, plan.least_count)
        return (
            _compute_score_terms(ngrams, sharding, branch, shared.value)
            for ngrams in chunks
        )

    def score_part(part: int) -> DataFrame:
        branches = model.filter(f"kind = 'branch' AND part = {part}")
        ngrams = sharding.blocks(texts, part, num_parts)
        terms = sharding.map_shards(
            branches,
            ngrams,
            score_shard,
            "doc_id long, key long, value double, n_tokens int",
        )
        log_prob = "IF(n_tokens > 0, value, weight + IF(value > 0, log1p(value / probability), 0)) AS log_prob"
        terms = terms.join(rare.hint("shuffle_hash"), "key", "left").selectExpr(
            "doc_id", "n_tokens", log_prob
        )
        return _aggregate_by_document(terms.filter("log_prob IS NOT NULL"))

    with workspace(spark, "scoring") as folder, settings(spark, PASS_CONF):
        scores = union_all(
            [stored(score_part(part), "scores", folder) for part in range(num_parts)]
        )
        scores = stored(_aggregate_by_document(scores), "scores")
    return scores.selectExpr(
        "doc_id",
        "n_tokens",
        "exp(round(-nullif(log_prob, 0) / n_tokens, 9)) AS perplexity",
    )


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one order. `rows` indexes a representative highest-order n-gram for each."""

    order: int
    rows: np.ndarray
    count: np.ndarray
    adjusted: np.ndarray

    def only(self, mask: np.ndarray) -> _NgramLevel:
        return _NgramLevel(
            self.order, self.rows[mask], self.count[mask], self.adjusted[mask]
        )


class _SharedModelState(NamedTuple):
    """State broadcast to all scoring tasks: discounts by language, order and count, and the frequent trunk rows."""

    langs: pd.Index
    discounts: np.ndarray
    keys: pd.Index
    weights: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def of(
        cls, discounts: DataFrame, frequent: DataFrame, order: int
    ) -> _SharedModelState:
        rows = sorted(
            discounts.select("lang", "order", "discounts")
            .filter(f"`order` <= {order}")
            .collect()
        )
        discount_table = np.array([row.discounts for row in rows]).reshape(-1, order, 3)
        keys, weights, probabilities = (
            column.to_numpy() for column in frequent.toArrow().columns
        )
        # Missing keys get index -1, so append sentinel values that contribute nothing to the score.
        lookup_arrays = np.append(weights, 0), np.append(probabilities, np.inf)
        return cls(
            _build_key_index([row.lang for row in rows[::order]]),
            discount_table,
            _build_key_index(keys),
            *lookup_arrays,
        )


def _build_key_index(keys) -> pd.Index:
    return pd.Index(np.array(keys, np.int64).view(np.uint64))


def _context_columns(order: int) -> list[str]:
    """Return the context key column names, ordered by context length. The empty context is keyed by language."""
    return ["lang", *(f"context_{size}" for size in range(1, order))]


def _iter_levels(
    ngrams: np.ndarray, contexts: list[np.ndarray], sharding: Sharding
) -> Iterator[tuple[_NgramLevel, _NgramLevel]]:
    """Yield a shard's branch n-grams and its partial trunk counts for each order, highest first."""
    _, depths = sharding.place(ngrams[LANG], ngrams[WORD:])
    rows, count, adjusted = np.arange(len(depths)), ngrams[TAG], ngrams[TAG]
    for order in range(sharding.order, 0, -1):
        group_ids, representatives = factorize_keys(
            contexts[order - 1][rows] ^ ngrams[WORD][rows]
        )
        representatives = rows[representatives]
        level = _NgramLevel(
            order,
            representatives,
            *(
                np.bincount(group_ids, weights).astype(np.int64)
                for weights in (count, adjusted)
            ),
        )
        in_trunk = depths[representatives] == order - 1
        branch = level.only(~in_trunk)
        yield branch, level.only(in_trunk)
        rows, count, adjusted = branch.rows, branch.count, None


def _compute_shard_counts(blocks: DataFrame, sharding: Sharding) -> DataFrame:
    """Return each shard's partial trunk counts. Rows with a null `word` count branch n-grams by `adjusted` count."""
    names = ["order", "count", "adjusted", "word", *_context_columns(sharding.order)]

    def build_batch(order: int, *columns: np.ndarray | None) -> pa.RecordBatch:
        num_rows = len(columns[0])
        columns = (
            np.full(num_rows, order),
            *columns,
            *[None] * (len(names) - len(columns) - 1),
        )
        arrays = [
            pa.nulls(num_rows, pa.int64()) if column is None else column.view(np.int64)
            for column in columns
        ]
        return pa.record_batch(arrays, names)

    def count_ngrams(ngrams: np.ndarray, _: Iterator) -> Iterator[pa.RecordBatch]:
        contexts, (lang_indices, langs) = compute_context_keys(
            ngrams[LANG], ngrams[WORD:]
        ), pd.factorize(ngrams[LANG])
        for branch, trunk in _iter_levels(ngrams, contexts, sharding):
            keys = (
                column[trunk.rows]
                for column in (ngrams[WORD], *contexts[: trunk.order])
            )
            yield build_batch(trunk.order, trunk.count, trunk.adjusted, *keys)
            low_count = branch.only(branch.adjusted <= 4)
            counts_of_counts = np.bincount(
                4 * lang_indices[low_count.rows] + low_count.adjusted - 1,
                minlength=4 * len(langs),
            )
            yield build_batch(
                branch.order,
                counts_of_counts,
                np.tile(np.arange(1, 5), len(langs)),
                None,
                langs.repeat(4),
            )

    return sharding.map_shards(
        blocks, None, count_ngrams, ", ".join(f"`{name}` long" for name in names)
    )


def _compute_trunk_counts(shard_counts: DataFrame, folder: str) -> list[DataFrame]:
    """Return trunk counts per order, unigrams first, by aggregating shard counts and higher-order trunk n-grams."""
    counts = []
    for order in range(shard_counts.agg(F.max("order")).first()[0] or 1, 0, -1):
        higher_order = (ngrams.withColumn("adjusted", lit(1)) for ngrams in counts[:1])
        ngrams = union_all(
            [shard_counts.filter(col("order") == order), *higher_order]
        ).groupBy("word", *_context_columns(order))
        ngrams = ngrams.agg(
            F.sum("count").alias("count"), F.sum("adjusted").alias("adjusted")
        )
        counts.insert(
            0, stored(ngrams, "grams", folder).withColumn("order", lit(order))
        )
    return counts


def _estimate_discounts(counts_of_counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the number of n-grams with counts 1 to 4."""
    sums = (expr(f"sum(IF(adjusted = {k}, count, 0)) AS n{k}") for k in (1, 2, 3, 4))
    estimates = (
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    )
    estimates = array(*map(expr, estimates))
    is_valid = forall(estimates, lambda discount: discount > 0)
    discounts = when(is_valid, estimates).otherwise(lit(FALLBACK_DISCOUNTS))
    return (
        counts_of_counts.groupBy("lang", "order")
        .agg(*sums)
        .select("lang", "order", discounts.alias("discounts"))
    )


def _interpolate_order(
    ngrams: DataFrame,
    order: int,
    discounts: DataFrame,
    lower_order: DataFrame | None,
    least_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Return one trunk order's context backoff weights, and its n-gram probabilities and log gains over backoff."""
    *shorter_context_cols, context_col = _context_columns(order)
    discounted_count = f"IF(count < {least_count}, 0, adjusted - discounts[int(least(adjusted, 3)) - 1]) AS share"
    ngrams = ngrams.join(discounts, ["lang", "order"]).selectExpr(
        "*", discounted_count, f"{context_col} AS context"
    )
    agg_exprs = (
        "sum(adjusted) AS total",
        "1 - sum(share) / sum(adjusted) AS backoff",
        "sum(count) AS uses",
    )
    uniform_prob = (
        "1D AS uniform" if shorter_context_cols else "1 / (count(*) + 1) AS uniform"
    )
    contexts = stored(
        ngrams.groupBy("context").agg(*map(expr, (*agg_exprs, uniform_prob))),
        "contexts",
    )
    retained = ngrams.filter("share > 0")
    if shorter_context_cols:
        lower_probs = lower_order.selectExpr(
            "key AS shorter", "probability AS below"
        ).hint("shuffle_hash")
        retained = (
            retained.selectExpr("*", f"{shorter_context_cols[-1]} ^ word AS shorter")
            .join(lower_probs, "shorter")
            .join(contexts, "context")
        )
    else:
        retained = retained.join(contexts, "context").withColumn(
            "below", col("uniform")
        )
    retained = retained.withColumn(
        "probability", expr("share / total + backoff * below")
    ).selectExpr(
        "context ^ word AS key",
        "probability",
        "ln(probability / (backoff * below)) AS weight",
        "count",
    )
    backoffs = contexts.selectExpr(
        "context AS key", "ln(backoff * uniform) AS weight", "uses AS count"
    )
    return backoffs, stored(retained, "seen")


def _split_by_frequency(
    trunk: DataFrame, max_frequent_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split the trunk into its most frequent rows (at most `max_frequent_rows`) and the remaining rows."""
    bucket = floor(4 * log2("count"))
    columns = ["key", "weight", "probability"]
    cutoff, cumulative_rows = -1, 0
    for bucket_id, num_rows in sorted(
        trunk.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > max_frequent_rows:
            cutoff = bucket_id
            break
    return trunk.filter(bucket > cutoff).select(columns), trunk.filter(
        bucket <= cutoff
    ).select(columns)


def _build_branch(
    train_ngrams: np.ndarray,
    sharding: Sharding,
    shared: _SharedModelState,
    least_count: int,
) -> list[tuple]:
    """Build a shard's lookup tables of context backoffs and discounted n-gram frequencies per order, bigrams first."""
    contexts = compute_context_keys(train_ngrams[LANG], train_ngrams[WORD:])
    lang_indices = shared.langs.get_indexer(train_ngrams[LANG])
    tables = []
    for (order, rows, count, adjusted), _ in _iter_levels(
        train_ngrams, contexts, sharding
    ):
        if order > 1:
            discounts = shared.discounts[
                lang_indices[rows], order - 1, np.minimum(adjusted, 3) - 1
            ]
            discounted = np.where(count < least_count, 0, adjusted - discounts)
            group_ids, keys = pd.factorize(contexts[order - 1][rows])
            totals = np.bincount(group_ids, adjusted)
            ngram_index = pd.Index(keys[group_ids] ^ train_ngrams[WORD][rows])
            frequencies = np.append(discounted / totals[group_ids], 0)
            tables.append(
                (
                    pd.Index(keys),
                    1 - np.bincount(group_ids, discounted) / totals,
                    ngram_index,
                    frequencies,
                )
            )
    return tables[::-1]


def _compute_score_terms(
    ngrams: np.ndarray,
    sharding: Sharding,
    branch: list[tuple],
    shared: _SharedModelState,
) -> pa.RecordBatch:
    """Return, per document, one row for each non-broadcast trunk lookup and one whose `value` sums all other terms.

    A word's probability is `gain + backoff * p`, where p is the trunk probability. The lookup row for p has
    `gain / backoff` as its `value`.
    """
    contexts, (_, depths) = compute_context_keys(
        ngrams[LANG], ngrams[WORD:]
    ), sharding.place(ngrams[LANG], ngrams[WORD:])
    gain = np.zeros(len(depths))
    backoff = np.ones(len(depths))
    has_mass = np.ones(len(depths), bool)
    rows = modelled_rows = np.flatnonzero(shared.langs.get_indexer(ngrams[LANG]) >= 0)
    for context_len, (context_index, backoffs, ngram_index, frequencies) in enumerate(
        branch, 1
    ):
        indices = context_index.get_indexer(contexts[context_len][rows])
        matched = rows[indices >= 0]
        factors = backoffs[indices[indices >= 0]]
        gain[matched], backoff[matched] = (
            factors * gain[matched],
            factors * backoff[matched],
        )
        matched = matched[has_mass[matched]]
        matched_freqs = frequencies[
            ngram_index.get_indexer(
                contexts[context_len][matched] ^ ngrams[WORD][matched]
            )
        ]
        gain[matched], has_mass[matched] = (
            matched_freqs + gain[matched],
            matched_freqs > 0,
        )
        rows = rows[(indices >= 0) | (depths[rows] >= context_len)]

    log_probs = np.log(backoff)
    ratios = gain / backoff
    deferred_lookups = []
    for context_len, context in enumerate(contexts):
        rows = modelled_rows = modelled_rows[depths[modelled_rows] >= context_len]
        lookups = (context[rows], np.zeros(len(rows))), (
            (context ^ ngrams[WORD])[rows],
            (ratios * (depths == context_len))[rows],
        )
        for keys, values in lookups:
            indices = shared.keys.get_indexer(keys)
            nonzero = np.flatnonzero(values)
            log_probs[rows] += shared.weights[indices]
            log_probs[rows[nonzero]] += np.log1p(
                values[nonzero] / shared.probabilities[indices[nonzero]]
            )
            unmatched = np.flatnonzero(indices < 0)
            deferred_lookups.append(
                (
                    ngrams[TAG][rows[unmatched]],
                    keys[unmatched],
                    values[unmatched],
                    np.zeros(len(unmatched), np.int32),
                )
            )
    doc_indices, doc_ids = pd.factorize(ngrams[TAG])
    doc_totals = (
        doc_ids,
        doc_ids,
        np.bincount(doc_indices, log_probs),
        np.bincount(doc_indices).astype(np.int32),
    )
    doc_ids, keys, values, token_counts = map(
        np.concatenate, zip(doc_totals, *deferred_lookups)
    )
    columns = [doc_ids.view(np.int64), keys.view(np.int64), values, token_counts]
    return pa.record_batch(columns, ["doc_id", "key", "value", "n_tokens"])


def _aggregate_by_document(terms: DataFrame) -> DataFrame:
    return terms.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("log_prob").alias("log_prob")
    )
