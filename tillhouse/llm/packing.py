"""Pack documents into training sequences of several allowed lengths, using variable-size best-fit bin packing.

A document is split only if it exceeds the maximum sequence length. Pieces are hash-partitioned into pools of a fixed
expected size, each a representative sample of the corpus. Each pool is packed in one task using best-fit decreasing:
the longest piece goes first, into the open sequence of any length that leaves the least free space. If none fits, a
new sequence is opened at the length with the lowest cost per token. Finally, each sequence is downsized to the cheapest
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.frames import hash_join_narrow
from tillhouse.llm.tokens import Tokenizer
from tillhouse.session import stored

PIECES_PER_POOL = 8192

# A sequence id stores the pool number in its high bits and the index within the pool in this many low bits.
SEQUENCE_BITS = 24


def training_costs(
    lengths: Sequence[int], overhead: float = 128, attention_span: float = 32768
) -> dict[int, float]:
    """Return each sequence length's cost in token equivalents: fixed overhead + tokens + a quadratic attention term."""
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


DEFAULT_COSTS = training_costs([512, 1024, 2048, 4096, 8192])


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    tokenizer: Tokenizer = Tokenizer(),
) -> DataFrame:
    """Tokenize and `pack` `docs` (`doc_id`, `text`). Only token counts are shuffled. Empty text yields one end token."""
    return pack(docs.select("doc_id", tokenizer.count("text").alias("n_tokens")), costs)


def pack(
    doc_sizes: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack every token of `doc_sizes` (`doc_id`, `n_tokens`) exactly once. `costs` maps allowed lengths to their costs.

    Returns one row per piece: `length` tokens from document position `start` are placed at `offset` in the sequence
    `sequence_id`, which has `used` tokens of its `capacity` filled. Duplicate rows are all packed and numbered by
    `copy`. Ties are broken by id, copy and start, so the result is deterministic. Rows with a null id or no tokens are
    ignored, as are extra columns.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    costs, max_length = dict(costs), max(costs)
    doc_sizes = stored(
        doc_sizes.select("doc_id", col("n_tokens").cast("long")), "sizes"
    )
    doc_sizes = doc_sizes.filter("doc_id IS NOT NULL AND n_tokens > 0")
    n_pieces = doc_sizes.selectExpr(
        f"coalesce(sum((n_tokens - 1) div {max_length} + 1), 0)"
    ).first()[0]
    pool_id = pmod(
        xxhash64("doc_id", "copy", "start"), lit(n_pieces // pool_pieces + 1)
    )
    pieces = (
        _number_duplicates(doc_sizes, pool_pieces)
        .withColumn("start", expr(f"explode(sequence(0, n_tokens - 1, {max_length}))"))
        .withColumns(
            {"length": expr(f"least(n_tokens - start, {max_length})"), "pool": pool_id}
        )
    )

    def pack_pool(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(
            ["length", "doc_id", "n_tokens", "copy", "start"],
            ascending=[False, *[True] * 4],
        )
        placements, used_tokens = pack_best_fit(pool["length"].tolist(), costs)
        seq_indices, offsets = zip(*placements)
        return pool.assign(
            sequence_id=pool["pool"] * (1 << SEQUENCE_BITS) + seq_indices,
            capacity=[
                cheapest_capacity(used_tokens[seq_index], costs)
                for seq_index in seq_indices
            ],
            used=[used_tokens[seq_index] for seq_index in seq_indices],
            offset=offsets,
        ).drop(columns="pool")

    schema = f"sequence_id long, capacity long, used long, offset long, {pieces.drop('pool').schema.toDDL()}"
    return pieces.groupBy("pool").applyInPandas(pack_pool, schema)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Pack `lengths` by best fit. Return each piece's (sequence index, offset) and each sequence's used token count."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    open_sequences = []
    used_tokens = []
    placements = []
    for length in lengths:
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_tokens, seq_index = open_sequences.pop(best_fit_index)
        else:
            free_tokens = next(
                capacity for capacity in by_unit_cost if capacity >= length
            )
            seq_index = len(used_tokens)
            used_tokens.append(0)
        placements.append((seq_index, used_tokens[seq_index]))
        used_tokens[seq_index] += length
        if free_tokens > length:
            insort(open_sequences, (free_tokens - length, seq_index))
    return placements, used_tokens


def cheapest_capacity(used_tokens: int, costs: Mapping[int, float]) -> int:
    return min(
        (cost, capacity) for capacity, cost in costs.items() if capacity >= used_tokens
    )[1]


def assemble_sequences(
    pieces: DataFrame,
    docs: DataFrame,
    tokenizer: Tokenizer = Tokenizer(),
    pad_token_id: int = 0,
) -> DataFrame:
    """Build the packed sequences: `tokens` padded to capacity, plus the `doc_ids` and `offsets` of their pieces.

    If different texts have the same id and token count, one of them is used for all.
    """
    tokenized = (
        docs.select("doc_id", "text")
        .distinct()
        .select("doc_id", tokenizer.ids("text").alias("ids"))
    )
    join_keys = ["doc_id", "n_tokens"]
    piece_tokens = hash_join_narrow(
        tokenized.withColumn("n_tokens", size("ids").cast("long")), pieces, join_keys
    )
    piece_tokens = piece_tokens.withColumn(
        "ids", expr("slice(ids, int(start) + 1, int(length))")
    )
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        piece_tokens.groupBy("sequence_id", "capacity", "used")
        .agg(parts)
        .withColumn(
            "parts",
            expr(
                "filter(parts, (part, at) -> at = 0 OR part.offset != get(parts, at - 1).offset)"
            ),
        )
        .selectExpr(
            "sequence_id",
            "used",
            f"concat(flatten(parts.ids), array_repeat({pad_token_id}, int(capacity - used))) AS tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _number_duplicates(doc_sizes: DataFrame, batch_size: int) -> DataFrame:
    """Number duplicate rows from 0. Rows are counted, then re-expanded in batches spread across tasks to avoid skew."""
    batches = doc_sizes.groupBy("doc_id", "n_tokens").count()
    batches = batches.withColumn(
        "first", expr(f"explode(sequence(0, count - 1, {batch_size}))")
    ).repartition("doc_id", "first")
    return batches.selectExpr(
        "doc_id",
        "n_tokens",
        f"explode(sequence(first, least(first + {batch_size}, count) - 1)) AS copy",
    )
