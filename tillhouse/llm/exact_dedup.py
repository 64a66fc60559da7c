"""Exact deduplication of a growing document folder, as a stateful stream using only built-in SQL functions.

State is stored in RocksDB without a watermark, so it never expires. For each digest it holds the id and locator (file
and row) of the first occurrence, never the text itself. A later row with the same digest is a candidate duplicate:
both texts are fetched by locator and compared in full before it is marked as a duplicate.

Texts are compared after collapsing each run of whitespace to a single space. Null is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    when,
    xxhash64,
)

from tillhouse.files import HadoopFolder
from tillhouse.llm.frames import hash_join_narrow, settings
from tillhouse.llm.words import collapse_whitespace
from tillhouse.operators.joins import lookup_join
from tillhouse.session import create_scratch_dir, stored, workspace

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

INPUT_SCHEMA = "doc_id long, text string"
LOCATOR_TYPE = "struct<file: string, row: long>"
DEDUP_RESULT_SCHEMA = f"doc_id long, locator {LOCATOR_TYPE}, digest string, held_at {LOCATOR_TYPE}, copy_of long, other_text string"

# File paths are hashed into this many buckets when selecting files to re-read, which bounds the size of the IN list.
NUM_FILE_BUCKETS = 1 << 16


def sha256(text: Column) -> Column:
    return sha2(text, 256)


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet files arriving in `landing`, storing its state and results in `folder`.

    Files must contain `doc_id` and `text`, and must not be moved or deleted because locators reference them. Rows are
    identified by locator, so a repeated row is treated like any other duplicate. Rows with a null id are ignored.
    """

    spark: SparkSession
    landing: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def over(cls, docs_df: DataFrame) -> DedupStream:
        """Create a stream in the shared scratch directory and write `docs_df` to its landing folder."""
        scratch_dir = create_scratch_dir(docs_df.sparkSession, "dedup")
        docs_df.withColumn("doc_id", col("doc_id").cast("long")).write.parquet(
            f"{scratch_dir}/landing", compression="zstd"
        )
        return cls(docs_df.sparkSession, f"{scratch_dir}/landing", scratch_dir)

    def advance(self, files_per_batch: int | None = None) -> DedupStream:
        """Process all files added since the last call, in a single micro-batch unless `files_per_batch` is set."""
        # Use a glob pattern so the path can also be a single file, which the streaming source otherwise rejects.
        parent, slash, name = self.landing.rstrip("/").rpartition("/")
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(INPUT_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        docs_df = reader.parquet(f"{parent}{slash}{{{name}}}").filter(
            "doc_id IS NOT NULL"
        )
        arrival = struct(
            current_timestamp().alias("batch_time"),
            "doc_id",
            _row_locator(docs_df).alias("locator"),
        )
        arrivals_df = docs_df.select(
            self.digest(collapse_whitespace("text")).alias("digest"),
            arrival.alias("arrival"),
        )
        state_df = arrivals_df.groupBy("digest").agg(F.min("arrival").alias("holder"))
        writer = (
            state_df.unionByName(arrivals_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch_df, _: self._log_verdicts(batch_df))
        )
        with settings(self.spark, STATE_STORE_CONF):
            query = writer.start()
        query.awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return every row processed so far, with `copy_of` set to the id it duplicates or null for a first occurrence.

        Results never change once written. `held_at` is the locator from the state store. On a hash collision, where
        the text at that locator differs, the row is not a duplicate and its own text is stored in `other_text`.
        """
        folder = HadoopFolder(self.spark, self.folder)
        paths = [folder.path("verdicts")] if folder.exists("verdicts") else []
        # Deduplicate, because a batch retried after a failure appends the same rows again.
        return self.spark.read.schema(DEDUP_RESULT_SCHEMA).parquet(*paths).distinct()

    def groups(self) -> DataFrame:
        """Return each row with its `digest`, its duplicate group's `group_size`, and that group's min id as `keep_id`.

        Exactly one row per group is flagged as `kept`, regardless of file arrival order.
        """
        members_df = stored(
            self.verdicts().withColumn("content", struct("held_at", "other_text")),
            "members",
        )
        agg_exprs = expr("min(struct(doc_id, locator)) AS first"), expr(
            "count(*) AS group_size"
        )
        return lookup_join(
            members_df,
            members_df.groupBy("content").agg(*agg_exprs),
            "content",
            "inner",
        ).selectExpr(
            "doc_id",
            "first.doc_id AS keep_id",
            "group_size",
            "locator = first.locator AS kept",
            "digest",
            "locator",
        )

    def unique_rows(self) -> DataFrame:
        """Return the retained row for each distinct text, with all its columns."""
        docs_df = self.spark.read.parquet(self.landing)
        docs_df = docs_df.select(
            struct("*").alias("row"), _row_locator(docs_df).alias("locator")
        )
        retained_locators_df = stored(
            self.groups().filter("kept").select("locator"), "kept"
        )
        return hash_join_narrow(
            docs_df, retained_locators_df, "locator", "left_semi"
        ).select("row.*")

    def _log_verdicts(self, batch_df: DataFrame) -> None:
        """Append the results for a micro-batch, which contains the incoming rows and the state for their digests."""
        with workspace(self.spark, "batch") as scratch_dir:
            # Re-read the batch in the caller's session, since a stateful stream's session can't split skewed keys.
            batch_df.write.parquet(f"{scratch_dir}/batch", compression="zstd")
            batch_df = self.spark.read.schema(batch_df.schema).parquet(
                f"{scratch_dir}/batch"
            )
            arrivals_df = batch_df.filter("arrival IS NOT NULL").select(
                "digest", "arrival.doc_id", "arrival.locator"
            )
            state_df = batch_df.filter("holder IS NOT NULL").select(
                "digest", "holder.doc_id", "holder.locator"
            )
            joined_df = stored(
                arrivals_df.join(
                    state_df.toDF("digest", "held_by", "held_at"), "digest"
                ),
                "held",
                scratch_dir,
            )
            first_seen_df = joined_df.filter("locator = held_at").drop("held_by")
            compared_df = self._compared(
                joined_df.filter("locator != held_at"), scratch_dir
            )
            results_df = compared_df.unionByName(
                first_seen_df, allowMissingColumns=True
            )
            results_df.write.parquet(
                f"{self.folder}/verdicts", mode="append", compression="zstd"
            )

    def _compared(self, candidates_df: DataFrame, scratch_dir: str) -> DataFrame:
        """Compare the full text of each candidate duplicate with the first occurrence of its digest."""
        locators_df = candidates_df.select(
            explode(array("locator", "held_at")).alias("locator")
        ).distinct()
        texts_df = stored(
            self._fetch(stored(locators_df, "locators", scratch_dir)),
            "texts",
            scratch_dir,
        )
        original_texts_df = texts_df.selectExpr(
            "locator AS held_at", "text AS held_text"
        )
        candidate_texts_df = hash_join_narrow(
            texts_df, candidates_df, "locator", "right"
        )
        missing_file_error = raise_error(
            concat(lit("A landed file is gone: "), col("held_at.file"))
        )
        is_duplicate = coalesce(col("text") == col("held_text"), missing_file_error)
        return candidate_texts_df.join(original_texts_df, "held_at", "left").select(
            "doc_id",
            "locator",
            "digest",
            "held_at",
            when(is_duplicate, col("held_by")).alias("copy_of"),
            when(~is_duplicate, col("text")).alias("other_text"),
        )

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Fetch the texts at the given locators, pruning unreferenced files from the scan."""
        buckets = locators_df.select(
            collect_set(_file_bucket(col("locator.file")))
        ).first()[0]
        docs_df = self.spark.read.schema(INPUT_SCHEMA).parquet(self.landing)
        docs_df = docs_df.filter(
            _file_bucket(docs_df.metadataColumn("_metadata")["file_path"]).isin(buckets)
        )
        matched_df = hash_join_narrow(
            docs_df.select(_row_locator(docs_df).alias("locator"), "text"),
            locators_df,
            "locator",
            "left_semi",
        )
        return matched_df.withColumn("text", collapse_whitespace("text"))


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _file_bucket(path: Column) -> Column:
    return pmod(xxhash64(path), lit(NUM_FILE_BUCKETS))
