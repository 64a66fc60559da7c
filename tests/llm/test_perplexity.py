import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, with_conflicting_columns, split_words
from tillhouse.llm import kneser_ney
from tillhouse.llm.kneser_ney import ModelConfig, score_documents, train_model
from tillhouse.llm.perplexity_filter import (
    classify_by_perplexity,
    select_trusted_documents,
)
from tillhouse.llm.queries import perplexity_verdicts
from tillhouse.operators import joins
from tillhouse.session import stored


def generate_markov_text(seed, n_words=60):
    """Generate synthetic text in which each word usually depends on the previous word."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        use_previous = rng.random() < 0.8
        word_id = (
            (word_id * 7 + int(rng.paretovariate(1.2))) % 40
            if use_previous
            else int(rng.paretovariate(0.3))
        )
        words.append(f"w{word_id}")
    return " ".join(words)


class ReferenceModel:
    """In-memory reference implementation of the recursive modified Kneser-Ney definition."""

    def __init__(self, texts, order, least_count):
        self.order, self.least_count = order, least_count
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.plain = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.followers = defaultdict(list)
        self.discounts = {}
        for size, counts in self.counts.items():
            for ngram in counts:
                self.followers[ngram[:-1]].append(ngram)
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
            discounts = [
                k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
            ]
            self.discounts[size] = discounts if min(discounts) > 0 else [0.5, 1.0, 1.5]

    def grams(self, text):
        words = [None] * (self.order - 1) + split_words(text) + [""]
        return [
            tuple(words[start : start + self.order])
            for start in range(len(words) - self.order + 1)
        ]

    def share(self, ngram):
        count = self.counts[len(ngram)][ngram]
        is_retained = count and (
            len(ngram) == 1 or self.plain[ngram] >= self.least_count
        )
        return (
            count - self.discounts[len(ngram)][min(count, 3) - 1] if is_retained else 0
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        observed = self.followers[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        total = sum(self.counts[len(ngram)][other] for other in observed)
        return (
            (
                self.share(ngram)
                + (total - sum(map(self.share, observed))) * backoff_prob
            )
            / total
            if observed
            else backoff_prob
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize(
    "plan",
    [
        ModelConfig(),
        ModelConfig(1, 1, 1, 5),
        ModelConfig(3, 1, 2, 0),
        ModelConfig(4, 2, 1, 40),
    ],
    ids=lambda plan: f"order {plan.order}",
)
def test_perplexities_match_reference_model(spark, plan):
    train_texts = {
        "en": [generate_markov_text(seed) for seed in range(80)] + [""],
        None: ["w1 w2 w1 w2 w3"] * 2,
    }
    trusted_df = documents(
        spark,
        [(0, text, lang) for lang, texts in train_texts.items() for text in texts],
    )
    texts = [
        generate_markov_text(0),
        generate_markov_text(500),
        "w1 w1 w1 w1",
        "never seen\tbefore",
        "w2",
        "",
        None,
    ]
    rows = [
        (10 * i + n, text, lang)
        for i, lang in enumerate(train_texts)
        for n, text in enumerate(texts)
    ]
    models = {
        lang: ReferenceModel(texts, plan.order, plan.least_count)
        for lang, texts in train_texts.items()
    }

    context = models["en"].grams(generate_markov_text(0))[5][:-1]
    vocabulary = [*models["en"].counts[1], ("unknown",)]
    assert sum(
        models["en"].probability(context + word) for word in vocabulary
    ) == pytest.approx(1)
    scores = score_documents(
        documents(spark, rows), train_model(trusted_df, plan), plan
    ).collect()
    expected = {doc_id: models[lang].perplexity(text) for doc_id, text, lang in rows}
    assert {row.doc_id: row.perplexity for row in scores} == pytest.approx(
        expected, rel=1e-7
    )


def test_thresholds_are_per_language_and_edge_case_rows_are_classified(spark):
    def generate_scrambled_text(seed):
        return " ".join(sorted(generate_markov_text(seed).split()))

    rows = [(n, generate_markov_text(n)) for n in range(88)] + [
        (n, generate_scrambled_text(n)) for n in range(100, 110)
    ]
    rows += [
        (200, generate_markov_text(200, 600_000)),
        *[(201, generate_markov_text(201))] * 2,
        (202, None),
        (203, " "),
    ]
    rows += [(n, "all of these tie", None) for n in range(300, 305)] + [
        (400, "no model", "xx"),
        (None, "w1"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [
        *((n, 1, None) for n in (*range(60), 300)),
        (100, 0, 0),
        (101, 1, 1),
        (102, None, 0),
        (None, 1, 0),
    ]
    trusted_df = select_trusted_documents(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    results = {
        row.doc_id: row for row in classify_by_perplexity(docs, trusted_df).collect()
    }
    assert trusted_df.count() == 61 and len(results) == len(rows) - 2
    assert {n for n, row in results.items() if not row.kept} == {
        *range(100, 110),
        202,
        203,
    }
    assert (
        results[0].threshold != results[300].threshold
        and results[400].perplexity is None
    )


def test_clean_corpus_is_fully_retained_unless_leeway_is_zero(spark):
    docs = documents(spark, [(n, generate_markov_text(n, 200)) for n in range(100)])
    plan = ModelConfig(passes=1)
    for leeway, expected_count in ((3, 100), (0, 90)):
        classified_df = classify_by_perplexity(
            docs, docs.filter("doc_id < 50"), leeway=leeway, plan=plan
        )
        assert classified_df.filter("kept").count() == expected_count


def test_perplexity_query_uses_unpruned_five_gram_model(spark, tmp_path):
    texts = [generate_markov_text(seed) for seed in range(30)]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.range(12).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    model = ReferenceModel(texts[:12], order=5, least_count=1)
    actual = {
        row.doc_id: row.perplexity
        for row in perplexity_verdicts(spark, str(tmp_path)).collect()
    }
    assert actual == pytest.approx(
        dict(enumerate(map(model.perplexity, texts))), rel=1e-7
    )


def test_unpruned_model_materializes_fewer_rows_than_corpus_word_count(
    spark, monkeypatch
):
    rng = random.Random(0)
    row_counts = []
    plan = ModelConfig(order=5, least_count=1, passes=1)
    # Synthetic texts in which nearly all 4-grams and 5-grams are unique.
    docs = documents(
        spark,
        [(n, " ".join(f"w{rng.randrange(50)}" for _ in range(500))) for n in range(60)],
    )

    def materialize_and_count(*args):
        df = stored(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(kneser_ney, "stored", materialize_and_count)
    assert (
        score_documents(docs, train_model(docs, plan), plan)
        .filter("perplexity < 50")
        .count()
        == 60
    )
    assert sum(row_counts) < 60 * 500


@pytest.mark.parametrize("order, least_count, common_grams", [(5, 1, 30), (3, 2, 0)])
def test_skewed_contexts_and_model_reload_preserve_perplexity(
    spark, tmp_path, order, least_count, common_grams
):
    # Synthetic words that differ only in their last character, with lengths around the hash's block boundaries.
    similar_words = [
        "x" * size + suffix
        for size in (0, 6, 7, 8, 15, 16, 23, 24, 31, 32, 70)
        for suffix in ".\0é"
    ]
    train_texts = (
        [generate_markov_text(seed) for seed in range(40)]
        + ["w1 w2 w3 w4 w5 w6"] * 20
        + [" ".join(similar_words[::2])]
    )
    texts = [
        *train_texts[-3:],
        generate_markov_text(500),
        "w1 w2 w3 w4 w9 w6",
        "\r\x0b".join(similar_words),
        "",
    ]
    plan = ModelConfig(order, least_count, 1, common_grams, shard_words=12)
    train_model(documents(spark, list(enumerate(train_texts))), plan).write.parquet(
        str(tmp_path / "model")
    )
    model_df = spark.read.parquet(str(tmp_path / "model"))
    reference_model = ReferenceModel(train_texts, order, least_count)
    scores = score_documents(
        documents(spark, list(enumerate(texts))), model_df, plan
    ).collect()
    expected = dict(enumerate(map(reference_model.perplexity, texts)))
    assert {row.doc_id: row.perplexity for row in scores} == pytest.approx(
        expected, rel=1e-7
    )


def test_arrow_batch_size_is_bounded_for_texts_and_blocks(spark, monkeypatch):
    # 12 MB of synthetic words in one partition. Every word is unique, so the encoded blocks are even larger.
    text_expr = "concat_ws(' ', transform(sequence(1, 2000), n -> hex(xxhash64(id, n)))) AS text"
    docs = spark.range(0, 360, 1, 1).selectExpr(
        "id AS doc_id", text_expr, "'en' AS lang"
    )
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow
    original_conf = spark.conf.getAll

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_bytes.add(batch.nbytes if batch.nbytes > 2 << 20 else 0)
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    plan = ModelConfig(order=5, least_count=1, passes=1, shard_words=1 << 16)
    assert (
        score_documents(docs, train_model(docs, plan), plan)
        .filter("n_tokens = 2001")
        .count()
        == 360
    )
    assert total_bytes.value > 24e6 and oversized_bytes.value == 0
    assert spark.conf.getAll == original_conf


def test_selects_trusted_documents_when_labels_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    labels_df = spark.range(300).selectExpr(
        "id AS doc_id", "id % 3 AS quality", "0 AS toxic"
    )
    trusted_df = select_trusted_documents(
        documents(spark, [(n, "w1") for n in range(400)]), labels_df.union(labels_df)
    )
    assert sorted(row.doc_id for row in trusted_df.collect()) == list(range(1, 300, 3))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert classify_by_perplexity(
        empty_df, empty_df, plan=ModelConfig(passes=1)
    ).isEmpty()
