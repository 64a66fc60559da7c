import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.mcd import chi_square_quantile, chi_square_cdf, fit_estimates
from tillhouse.llm.quality_outliers import classify_by_quality
from tillhouse.llm.text_statistics import text_statistics

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def fit_cohorts(spark, points_by_cohort, min_stddevs):
    rows = [
        (cohort, point.tolist())
        for cohort, points in points_by_cohort.items()
        for point in points
    ]
    estimates_df = fit_estimates(
        spark.createDataFrame(rows, "cohort string, point array<double>").coalesce(2),
        min_stddevs,
    )
    shape = len(min_stddevs), len(min_stddevs)
    return {
        row.cohort: (row.center, np.linalg.inv(np.reshape(row.precision, shape)))
        for row in estimates_df.collect()
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "#",
        "<😀>",
        "é\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v\f",
        "\x1c\x85\u2003",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a",
        "a b c a b",
        "a a a",
        "a a a a",
        "x y z " * 40_000,
        generate_text(1, 100_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(200)]
    rows = text_statistics(documents(spark, list(enumerate(texts))), "doc_id").collect()
    assert {row.doc_id: [row[name] for name in COUNT_COLUMNS] for row in rows} == dict(
        enumerate(map(plain_counts, texts))
    )


def test_chi_square_quantiles_match_reference_values():
    expected = {(0.975, 2): 7.378, (0.5, 5): 4.351, (0.999, 6): 22.458}
    assert {args: round(chi_square_quantile(*args), 3) for args in expected} == expected


def test_mcd_estimates_ignore_outliers_and_match_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    large = np.vstack(
        [
            rng.multivariate_normal([1, 2], covariance, 4000),
            rng.normal([-6, 12], 1, (2000, 2)),
        ]
    )
    small = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(15, 3, (5, 2))])
    estimates = fit_cohorts(
        spark,
        {"large": large, "small": small, "tied": np.ones((30, 2))},
        [0.001, 0.001],
    )

    assert estimates["large"][0] == pytest.approx([1, 2], abs=0.1)
    assert estimates["large"][1] == pytest.approx(covariance, rel=0.15)
    assert estimates["tied"][1] == pytest.approx(np.eye(2) * 1e-6, abs=1e-9)

    best_subset = min(
        map(np.array, combinations(small, 7)),
        key=lambda points: np.linalg.det(np.cov(points.T)),
    )
    corrected_cov = (
        np.cov(best_subset.T, bias=True)
        * 0.5
        / chi_square_cdf(chi_square_quantile(0.5, 2), 4)
    )
    centered = small - best_subset.mean(axis=0)
    inliers = np.einsum(
        "ij,jk,ik->i", centered, np.linalg.inv(corrected_cov), centered
    ) <= chi_square_quantile(0.975, 2)
    assert estimates["small"][0] == pytest.approx(small[inliers].mean(axis=0))


def test_outliers_are_detected_per_cohort(spark):
    def generate_symbol_text(seed):
        return generate_text(seed).replace(" ", "### ")

    # Synthetic outliers mixed with prose, plus a source where symbol-heavy text is normal.
    clean = [(n, generate_text(n, 60 + 7 * n)) for n in range(60)] + [
        (n, generate_symbol_text(n), "en", "code") for n in range(100, 130)
    ]
    clean += [
        (200, generate_text(200), "en", None),
        (201, generate_text(201, 2000)),
        (None, generate_text(202)),
        *[(203, generate_text(3))] * 2,
    ]
    clean += [(204, generate_symbol_text(204), None, None)]
    outliers = [(300, generate_symbol_text(300)), (301, generate_text(301).upper())]
    outliers += [
        (302, generate_text(302), "en", "code"),
        (303, generate_symbol_text(303), "en", None),
    ]
    base_failures = [
        (400, None),
        (401, ""),
        (402, generate_text(402, 49)),
        (403, generate_text(403, 60) + " a b c" * 21),
    ]
    classified_df = classify_by_quality(
        with_conflicting_columns(documents(spark, clean + outliers + base_failures))
    )
    rows = classified_df.collect()
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        row[0] for row in clean
    )
    assert {row.doc_id for row in rows if row.base_failed} == {400, 401, 402, 403}
    assert {row.doc_id for row in rows if row.distance is None} == {
        204,
        400,
        401,
        402,
        403,
    }
    assert not uses_python_udf(classified_df)
