"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
rows of `docs` with their columns unchanged, including any extra columns. Every stage treats null text as empty, treats
a null language or source as a distinct value, drops rows with a null `doc_id`, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import DedupStream
from tillhouse.llm.mixing import cycling_weights, mix_sources
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_outliers import drop_low_quality
from tillhouse.llm.queries import SOURCE_WEIGHTS
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import stored


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact text duplicates, keeping the row with the smallest `doc_id` in each group."""
    return DedupStream.over(docs).advance().unique_rows()


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the row with the smallest `doc_id` in each group."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to each source's target share of words, preserving `doc_id`."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS)).rows(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into training sequences and return one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_sound_texts),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet` in a folder. Each result is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
