"""Run file-based streaming jobs with exactly-once writes to a warehouse."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources import published
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import INPUT_SCHEMAS
from tillhouse.sources.store import Transaction, Warehouse

BACKFILL_FILE_ROWS = 250_000


class StreamJob(NamedTuple):
    """A streaming job over the input table `source`.

    `apply` processes each micro-batch, given a transaction and the load time. The optional `at_start` hook runs before
    the stream starts.
    """

    name: str
    source: str
    apply: Callable[[Transaction, DataFrame, datetime], None]
    at_start: Callable[[Transaction], None] | None = None


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    source: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `landing_dir` as a stream, using the declared schema of `source`."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
    }
    return (
        spark.readStream.schema(INPUT_SCHEMAS[source])
        .options(**options)
        .parquet(landing_dir)
    )


def apply_batch_once(
    warehouse: Warehouse, job: StreamJob, batch_df: DataFrame, batch_id: int
) -> None:
    """Apply a micro-batch idempotently, skipping it if it is already committed.

    Spark replays the last batch if it stopped between the warehouse commit and its own. The batch ID is stored in the
    warehouse commit to detect such replays. The checkpoint ID is stored too: a new checkpoint would restart batch IDs
    at 0 for different rows, so it is rejected.
    """
    progress_key = f"stream/{job.name}"
    checkpoint_id = json.loads(
        warehouse.folder.read_text(f"_streams/{job.name}/metadata")
    )["id"]
    stored_checkpoint_id, last_batch_id = warehouse.snapshot().progress.get(
        progress_key, (checkpoint_id, -1)
    )
    if stored_checkpoint_id != checkpoint_id:
        raise RuntimeError(
            f"The checkpoint of stream {job.name!r} isn't the one that the warehouse was loaded with."
        )
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"The checkpoint of stream {job.name!r} is older than the warehouse's tables."
        )
    if batch_id == last_batch_id:
        # The previous run may have stopped after committing but before updating the published tables.
        published.follow(warehouse.snapshot())
        return
    with warehouse.transaction() as txn:
        job.apply(txn, batch_df, datetime.now(UTC))
        txn.progress[progress_key] = [checkpoint_id, batch_id]


def start(
    warehouse: Warehouse,
    job: StreamJob,
    stream_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming job.

    By default, it processes the available data and stops. With a trigger `interval` such as '1 minute', it keeps
    running. The checkpoint is stored in the warehouse so that batch IDs stay consistent with the tables.
    """
    if job.at_start:
        with warehouse.transaction() as txn:
            job.at_start(txn)
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: apply_batch_once(warehouse, job, df, batch_id)
        )
        .option("checkpointLocation", warehouse.folder.path(f"_streams/{job.name}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def process_available_files(
    warehouse: Warehouse,
    job: StreamJob,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Process the files added to `landing_dir` since the last run. This is the entry point for scheduled runs."""
    start(
        warehouse,
        job,
        read_landing_stream(warehouse.spark, landing_dir, job.source, files_per_batch),
    ).awaitTermination()


def backfill(
    warehouse: Warehouse, job: StreamJob, exports: Exports, num_batches: int = 3
) -> None:
    """Stream an entire exported table through a job in micro-batches. A rerun processes only the remaining files.

    A Parquet source with at least `num_batches` files is streamed in place. Other sources are first split into files.
    """
    source_df = exports[job.source]
    landing_dir = exports.path(job.source)
    if exports.format(job.source) != "parquet" or _count_files(source_df) < num_batches:
        landing_dir = _split_into_files_once(
            warehouse, source_df, f"{landing_dir}#{job.name}", num_batches
        )
        source_df = warehouse.spark.read.schema(source_df.schema).parquet(landing_dir)
    process_available_files(
        warehouse, job, landing_dir, math.ceil(_count_files(source_df) / num_batches)
    )


def _count_files(df: DataFrame) -> int:
    return df.select("_metadata.file_path").distinct().count()


def _split_into_files_once(
    warehouse: Warehouse, df: DataFrame, source_id: str, num_batches: int
) -> str:
    """Split a DataFrame into staged Parquet files without a shuffle, and return their directory.

    The file source tracks progress by file path, so a restart reuses the same files.
    """
    pointer_path = f"_backfills/{uuid.uuid5(uuid.NAMESPACE_URL, source_id).hex}.txt"
    if not warehouse.folder.exists(pointer_path):
        staging_dir = f"_backfills/{uuid.uuid4().hex}"
        rows_per_file = min(math.ceil(df.count() / num_batches), BACKFILL_FILE_ROWS)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            warehouse.folder.path(staging_dir)
        )
        warehouse.folder.create_text(pointer_path, staging_dir)
    return warehouse.folder.path(warehouse.folder.read_text(pointer_path))
