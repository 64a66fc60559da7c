"""Tests for the LLM corpus queries against the sample tables."""

import hashlib
import html
import re

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.perplexity_filter import (
    classify_by_perplexity,
    select_trusted_documents,
)
from tillhouse.specs import get_spec_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    connection = duckdb.connect()
    for name in ("documents", "pages", "conversations", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def get_retention_rates(classified_df, labels_df):
    rates_df = (
        classified_df.join(labels_df, "doc_id")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    return dict(rates_df.collect())


@pytest.mark.parametrize("query", [queries.archived_pages, queries.exact_duplicates])
def test_query_matches_reference_sql(spark, folder, tables, query):
    result_df = query(spark, folder)
    cursor = tables.execute(get_spec_sql(query.__name__))
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df.columns, result_df.collect(), cursor.fetchall())


def test_outliers_match_low_quality_labels(spark, folder):
    classified_df = queries.quality_verdicts(spark, folder).filter("NOT base_failed")
    retention_rates = get_retention_rates(
        classified_df, spark.read.parquet(f"{folder}/labels.parquet")
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.1


def test_perplexity_separates_held_out_documents_by_quality(spark, data_root):
    docs, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    classified_df = classify_by_perplexity(
        docs, select_trusted_documents(docs, labels_df.filter("doc_id % 2 = 0"))
    )
    retention_rates = get_retention_rates(
        classified_df, labels_df.filter("doc_id % 2 = 1")
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.4


def test_secret_digests_and_counts_match_spans(spark, folder):
    rows = queries.secret_spans(spark, folder).collect()
    assert sum(row.n_assign for row in rows) > 0
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row.spans.count(kind) for kind in ("assign", "access", "hex")] == list(
            row[1:4]
        )


def test_source_totals_are_within_tolerance_of_targets(spark, folder):
    totals = (
        queries.source_mix(spark, folder)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert [row[2] for row in totals] == pytest.approx(
        [row.target for row in totals], rel=0.01
    )


def test_identical_fingerprints_share_a_component(spark, folder):
    rows = queries.near_duplicates(spark, folder).collect()
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) and row.component_id <= row.doc_id
        for row in rows
    )
    assert (
        len({row.fingerprint for row in rows})
        == len({row[1:] for row in rows})
        < len(rows)
    )


def test_main_texts_match_article_content(spark, folder, tables):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in tables.execute(
            "SELECT page_id, html FROM pages"
        ).fetchall()
    }
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, folder).collect()
    } == expected
