"""Session configuration, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import HadoopFolder

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_DIR = "spark.checkpoint.dir"
FORCE_SKEW_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs several hundred distinct stages; the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Externally created sessions are also supported."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def split_skewed_joins(spark: SparkSession) -> None:
    """Force skew join optimization even when the next step groups by the join key, unless already configured.

    Called when inputs or a warehouse are opened, never while building a query plan.
    """
    if spark.conf.get(FORCE_SKEW_JOIN, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN, "true")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory. It is kept until the application exits."""
    return HadoopFolder(spark, get_shared_dir(spark)).make_temporary(label)


def workspace(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a shared scratch directory scoped to a `with` block, so long-running streams don't leak files."""
    return HadoopFolder(spark, get_shared_dir(spark)).workspace(label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputation and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` in executor memory for the duration of a `with` block. `rows` must be deterministic.

    Nothing spills to disk: partitions that don't fit or are lost are recomputed from the last shuffle.
    """
    rows.persist(StorageLevel.MEMORY_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def stored(rows: DataFrame, label: str, output_dir: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, in the shared directory by default, and read the result back.

    Like a checkpoint, the table survives executor loss. It is also compressed, supports column pruning, and has size
    statistics that Spark uses to decide whether to broadcast it.
    """
    path = f"{output_dir or create_scratch_dir(rows.sparkSession, label)}/{label}-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration and catalog, but no temporary views or cached metadata."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to each item concurrently, so one Spark job's straggler tasks don't leave the cluster idle.

    The jobs must be independent. Results are in input order. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run `steps` concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
