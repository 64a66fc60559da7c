"""Mix sources to target weights with Sainte-Laguë apportionment, using only Spark SQL functions.

Each source's documents are shuffled with a seed and concatenated into a token stream, which is repeated once per
allowed epoch and split into fixed-size blocks. Each block position in the mix is a slot (the `seat` column). A
source's k-th slot has the quotient weight / (2k + 1), slots go to the highest quotients, and each shard is a contiguous
range of slots in that order. Every shard therefore has integer quotas, and any prefix of the shards is itself optimally
apportioned. Each source then fills its slots with blocks from the start of its token stream, in a different seeded
order for each epoch.

All work is distributed by document or by block. Only tables with one row per source are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.frames import join_deduplicated_docs, with_prefix_sums
from tillhouse.llm.words import word_count
from tillhouse.session import stored

# The block size is reduced until the average source has this many blocks, to limit rounding error on a small corpus.
BLOCKS_PER_SOURCE = 512


@dataclass(frozen=True)
class MixConfig:
    """`budget` is the mix size as a fraction of the corpus; `epochs` is the maximum number of passes over a source."""

    budget: float = 1.0
    epochs: int = 3
    block_tokens: int = 2048
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    * `sources`: `source`, its index `source_no`, `weight`, `source_size` and `target`;
    * `documents`: `doc_id`, `source_no`, `size`, and `n_rows`, the number of input rows with that id;
    * `quotas`: the number of `blocks` per `shard` and `source_no`;
    * `slices`: for each `shard` and `seat`, the token range [`start`, `end`) of a `doc_id`, and the `epoch`.
    """

    sources: DataFrame
    documents: DataFrame
    quotas: DataFrame
    slices: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source's statistics and its sampled token count (`taken`) over all epochs."""
        sampled = self.slices.groupBy("doc_id").agg(
            F.sum(col("end") - col("start")).alias("taken")
        )
        return (
            self.documents.join(self.sources, "source_no")
            .join(sampled, "doc_id", "left")
            .fillna({"taken": 0})
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, each repeated as many times as it is sampled.

        Texts are never truncated: the document in which a source's last block ends is included if at least half of it
        is sampled.
        """
        copies = (
            self.usage()
            .filter("size > 0")
            .selectExpr("doc_id", "n_rows", "int(round(taken / size)) AS copies")
        )
        sampled_docs = join_deduplicated_docs(docs, copies.filter("copies > 0"))
        return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
            "row.*"
        )


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Sources missing from `weights` are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> MixResult:
    """Mix `docs` (`doc_id`, `source`, `text`). `size` is the token count and defaults to the word count.

    The budget is split between sources by `weight`. Each target is capped at `config.epochs` times the source's size,
    and the excess is redistributed to the other sources. Ties between quotients go to the source that sorts first. The
    result is deterministic for the same rows and seed, regardless of partitioning.

    A null source is treated as a separate source, and null or empty texts are never sampled. Rows are deduplicated by
    id, keeping the largest. Rows with a null id and extra columns are ignored. Empty input produces empty tables.
    """
    size = greatest((word_count("text") if size is None else size).cast("long"), lit(0))
    doc_sizes = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct(size.alias("size"), "source").alias("row")
    )
    doc_sizes = doc_sizes.groupBy("doc_id").agg(
        F.max("row").alias("row"), count("*").alias("n_rows")
    )
    doc_sizes = stored(
        doc_sizes.select(
            "doc_id", "n_rows", "row.size", struct("row.source").alias("name")
        ),
        "sizes",
    )
    sources = stored(_with_token_targets(doc_sizes, weight, config), "sources")
    doc_offsets = stored(
        _add_source_offsets(doc_sizes.join(sources, "name"), config.seed), "tape"
    )

    n_sources, total_tokens = sources.selectExpr(
        "count_if(target > 0)", "coalesce(sum(target), 0)"
    ).first()
    block_size = max(
        1,
        min(
            config.block_tokens,
            round(total_tokens) // (BLOCKS_PER_SOURCE * max(n_sources, 1)),
        ),
    )
    slices = _split_into_blocks(doc_offsets, block_size, config.epochs)
    slots = stored(_allocate_slots(slices, sources, block_size, config), "seats")
    # Force a sort-merge join: Spark estimates `slices` at the compressed size of `doc_offsets` and might broadcast it.
    assignments = _assign_blocks_to_slots(slots, config.seed).hint("merge")
    return MixResult(
        sources.select("source", "source_no", "weight", "source_size", "target"),
        doc_offsets.select("doc_id", "source_no", "size", "n_rows"),
        slots.groupBy("shard", "source_no").agg(count("*").alias("blocks")),
        slices.join(assignments, ["source_no", "block"]).select(
            "shard", "seat", "source_no", "doc_id", "epoch", "start", "end"
        ),
    )


def _with_token_targets(
    doc_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's token `target` by water-filling: sources saturate in ascending order of limit / weight.

    Assuming that the first k sources are saturated gives a candidate level (tokens per unit weight) for the rest. No
    candidate exceeds the true level and one equals it, so the true level is their maximum.
    """
    sources = doc_sizes.groupBy("name").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = sources.withColumn("source", col("name.source"))
    sources = sources.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    sources = sources.withColumn(
        "limit", expr(f"IF(weight > 0, {config.epochs} * source_size, 0)")
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(try_divide("limit", "weight"), "source_no")
    saturated_tokens = F.sum("limit").over(saturation_window) - col("limit")
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = try_divide(
        config.budget * F.sum("source_size").over(global_window) - saturated_tokens,
        remaining_weight,
    )
    sources = sources.withColumn("guess", level)
    return sources.withColumn(
        "target", least("limit", col("weight") * F.max("guess").over(global_window))
    )


def _stretch(hash_col: str, n_rows: Column) -> Column:
    """Bucket a 64-bit hash into about sqrt(n_rows) equal ranges, so each prefix sum level has about that many rows."""
    return floor(col(hash_col) / 2.0**64 * sqrt(n_rows))


def _add_source_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's token `offset` within the shuffled documents of its source."""
    doc_sizes = doc_sizes.withColumn("lot", xxhash64(lit(seed), "doc_id"))
    bucket = _stretch("lot", col("documents"))
    doc_offsets = with_prefix_sums(
        doc_sizes, ["source_no"], bucket, ["lot", "doc_id"], {"offset": col("size")}
    )
    return doc_offsets.select(
        "doc_id", "n_rows", "size", "offset", "source_no", "source_size", "weight"
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_size: int, epochs: int
) -> DataFrame:
    """Split each document at block boundaries, once per epoch. `opens` flags the first slice of each block."""
    return (
        doc_offsets.filter("size > 0 AND weight > 0")
        .withColumn("epoch", explode(lit(list(range(epochs)))))
        .withColumn("offset", expr("epoch * source_size + offset"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size}))"
            ),
        )
        .withColumn("border", expr(f"block * {block_size} - offset"))
        .withColumn("opens", col("border") >= 0)
        .selectExpr(
            "*",
            "greatest(border, 0) AS start",
            f"least(border + {block_size}, size) AS end",
        )
    )


def _allocate_slots(
    slices: DataFrame, sources: DataFrame, block_size: int, config: MixConfig
) -> DataFrame:
    """Allocate slots to candidates in descending quotient order. A source has one candidate per block."""
    n_slots, total_weight = sources.selectExpr(
        f"coalesce(sum(IF(target < limit, target / {block_size}, ceil(limit / {block_size}))), 0)",
        "coalesce(sum(weight), 0)",
    ).first()
    candidates = slices.filter("opens").selectExpr(
        "source_no", "epoch", "block", "weight / (2 * block + 1) AS quotient"
    )
    # A candidate's rank is about total_weight / (2 * quotient), so each bucket holds about sqrt(n_slots) candidates.
    bucket = floor(total_weight / max(n_slots, 1) ** 0.5 / (2 * col("quotient")))
    ranked = with_prefix_sums(
        candidates, [], bucket, [desc("quotient"), "source_no"], {"seat": lit(1)}
    )
    slots = ranked.filter(col("seat") < round(round(n_slots, 6)))
    return slots.selectExpr(
        f"seat div {config.shard_blocks} AS shard",
        "seat",
        "source_no",
        "epoch",
        "block",
    )


def _assign_blocks_to_slots(slots: DataFrame, seed: int) -> DataFrame:
    """Assign a `block` to each slot: a source's k-th slot gets its k-th block, ordered by epoch and seeded hash."""
    slot_counts = stored(slots.groupBy("source_no").agg(count("*").alias("won")), "won")
    blocks = slots.select("source_no", "epoch", "block").join(slot_counts, "source_no")
    blocks = blocks.withColumn("lot", xxhash64(lit(seed), "source_no", "block"))
    bucket = struct("epoch", _stretch("lot", col("won")).alias("range"))
    blocks = with_prefix_sums(
        blocks, ["source_no"], bucket, ["lot", "block"], {"draw": lit(1)}
    )
    slot_ranks = slots.selectExpr("shard", "seat", "source_no", "block AS draw")
    return slot_ranks.join(
        blocks.select("source_no", "draw", "block"), ["source_no", "draw"]
    )
