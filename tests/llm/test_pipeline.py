from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillhouse.session import stored


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (n, generate_text(n, 150), "en", ("a", "b", None)[n % 3]) for n in range(90)
    ] + [(90, generate_text(90, 2500), None, "a")]
    # Synthetic low-quality or invalid rows, exact duplicates and a near-duplicate.
    bad_rows = [
        (100, None),
        (101, "too short"),
        (102, generate_text(102).replace(" ", "$$$ "), "en", "a"),
        (None, generate_text(103)),
    ]
    exact_dups = [clean[0], (200, clean[1][1].replace(" ", "  "), "en", "a")]
    near_dups = [(300, clean[90][1].lower(), None, "b")]
    docs = with_conflicting_columns(
        documents(spark, clean + bad_rows + exact_dups + near_dups)
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(stored(stage(spark, outputs[-1] if outputs else docs, ""), name))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    filtered, exact_deduped, near_deduped, mixed, chunks = (
        output.collect() for output in outputs
    )
    for actual, expected in (
        (filtered, clean + exact_dups + near_dups),
        (exact_deduped, clean + near_dups),
        (near_deduped, clean),
    ):
        assert Counter(row[:4] for row in actual) == Counter(expected)
    assert {row[:4] for row in mixed} < set(clean)
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert (word_counts["b"], word_counts[None]) == pytest.approx(
        (16_000 / 3, 16_000 / 2), abs=90
    )
    assert Counter(row.doc_id for row in chunks if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
