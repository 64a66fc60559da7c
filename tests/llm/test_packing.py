import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tokenizers

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    cheapest_capacity,
    pack,
    pack_documents,
)

# Sequence length 64 has the lowest cost per token.
COSTS = {16: 24.0, 32: 38.0, 64: 70.0, 128: 150.0}
DOC_SIZE_SCHEMA = "doc_id long, n_tokens long"


def test_best_fit_matches_linear_scan_of_open_sequences():
    rng = random.Random(8)
    lengths = sorted(
        (min(int(rng.expovariate(1 / 30)) + 1, 128) for _ in range(800)), reverse=True
    )
    bins, expected = [], []
    for length in lengths:
        candidates = [
            (size - used, bin_index)
            for bin_index, (size, used) in enumerate(bins)
            if size - used >= length
        ]
        if not candidates:
            bins.append([64 if length <= 64 else 128, 0])
        bin_index = min(candidates)[1] if candidates else len(bins) - 1
        expected.append((bin_index, bins[bin_index][1]))
        bins[bin_index][1] += length
    assert pack_best_fit(lengths, COSTS) == (expected, [used for _, used in bins])


def test_sequence_capacity_shrinks_to_fit_contents(spark):
    chunks = pack(
        spark.createDataFrame(
            [(1, 100), (2, 60), (3, 28), (4, 12), (5, 11)], DOC_SIZE_SCHEMA
        ),
        COSTS,
    ).collect()
    assert {row.doc_id: (row.capacity, row.offset) for row in chunks} == {
        1: (128, 0),
        3: (128, 100),
        2: (64, 0),
        4: (32, 0),
        5: (32, 12),
    }


def test_every_token_is_packed_once_and_duplicate_rows_spread_across_pools(spark):
    rng = random.Random(9)
    rows = [(n, int(rng.lognormvariate(3, 1.2)) + 1) for n in range(2000)] + [
        (-1, 20)
    ] * 1000
    sizes_df = spark.createDataFrame(
        [*rows, (None, 5), (-2, 0), (-3, None)], DOC_SIZE_SCHEMA
    )
    chunks = pack(sizes_df, COSTS, pool_pieces=300).collect()
    assert set(chunks) == set(
        pack(sizes_df.repartition(3), COSTS, pool_pieces=300).collect()
    )

    packed_tokens = Counter(
        (row.doc_id, pos)
        for row in chunks
        for pos in range(row.start, row.start + row.length)
    )
    assert packed_tokens == Counter(
        (doc_id, pos) for doc_id, size in rows for pos in range(size)
    )
    positions_by_sequence = defaultdict(list)
    for row in chunks:
        positions_by_sequence[row.sequence_id, row.capacity, row.used] += range(
            row.offset, row.offset + row.length
        )
    for (_, capacity, used), positions in positions_by_sequence.items():
        assert sorted(positions) == list(range(used)) and capacity == cheapest_capacity(
            used, COSTS
        )
    assert packed_tokens.total() > 0.98 * sum(
        capacity for _, capacity, _ in positions_by_sequence
    )
    assert max(Counter(row.sequence_id >> 24 for row in chunks).values()) < 400


def test_assembled_sequences_decode_to_original_texts(spark):
    texts = {
        1: generate_text(1, 20_000),
        2: "naïve 😀 <|endoftext|>",
        3: "",
        4: None,
        5: "twice",
    }
    texts[6] = "x" * 1_000_000 + " " * 100_000
    docs = with_conflicting_columns(documents(spark, [*texts.items(), (5, "twice")]))
    chunks_df = pack_documents(docs)
    sequences = {
        row.sequence_id: row.tokens
        for row in assemble_sequences(chunks_df, docs).collect()
    }
    tokens = defaultdict(list)
    for row in chunks_df.orderBy("start").collect():
        assert len(sequences[row.sequence_id]) == row.capacity
        tokens[row.doc_id, row.copy] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    assert len(tokens) == 7
    for (doc_id, _), token_ids in tokens.items():
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (
            texts[doc_id] or "",
            50256,
        )


def test_pack_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError, match="length"):
        pack(spark.createDataFrame([], DOC_SIZE_SCHEMA), {})
