"""Queries that run each corpus operator with its standard settings on a full table in a directory of Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from tillhouse.llm import warc
from tillhouse.llm.chat import render_chats
from tillhouse.llm.exact_dedup import DedupStream
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.kneser_ney import ModelConfig
from tillhouse.llm.mixing import cycling_weights, mix_sources
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.perplexity_filter import (
    classify_by_perplexity,
    select_trusted_documents,
)
from tillhouse.llm.quality_outliers import classify_by_quality
from tillhouse.llm.secret_scan import PLAINTEXT_PATTERNS, scan_secrets
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.session import create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
FULL_MODEL = ModelConfig(order=5, least_count=1)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    warc.write_archive(_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_records(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records, *payload_columns).selectExpr(
        "page_id", *payload_columns, "record_type", "original_page_id AS refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, Mahalanobis distance from its cohort, and `kept` flag."""
    classified = classify_by_quality(_table(spark, data_dir, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return classified.select(*dict.fromkeys(leading_columns + classified.columns))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stateful streaming deduplication and return each document's exact-duplicate group."""
    stream = DedupStream(
        spark, f"{data_dir}/documents.parquet", create_scratch_dir(spark, "dedup")
    )
    return (
        stream.advance()
        .groups()
        .selectExpr("doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per plaintext kind, a digest of those spans, and a list of all its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return concat_ws(",", parts)

    return scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAINTEXT_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PLAINTEXT_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the maximal conversations as ChatML, with the spans to train on."""
    return render_chats(_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    mix = mix_sources(
        _table(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS)
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 512 to 8,192 tokens and return each piece's placement."""
    return pack_documents(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its near-duplicate group, linked by Hamming distances of up to 3."""
    groups = near_duplicate_groups(
        _table(spark, data_dir, "documents"), shingle_words=3, distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag under an unpruned 5-gram model of all trusted documents."""
    docs = _table(spark, data_dir, "documents")
    return classify_by_perplexity(
        docs,
        select_trusted_documents(docs, _table(spark, data_dir, "labels")),
        plan=FULL_MODEL,
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
