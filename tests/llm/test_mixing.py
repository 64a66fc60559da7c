import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import documents, uses_python_udf, with_conflicting_columns
from tillhouse.llm.mixing import MixConfig, cycling_weights, fixed_weights, mix_sources

WEIGHTS = {"hot": 1, "middle": 3, "small": 6, None: 2}
PLAN = MixConfig(block_tokens=8, shard_blocks=100)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = (
        ["hot"] * 300
        + ["middle"] * 90
        + ["small"] * 8
        + [None] * 120
        + ["unwanted"] * 20
    )
    return documents(
        spark,
        [
            (n, "w " * rng.randint(0, 90), "en", source)
            for n, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, fixed_weights(WEIGHTS), PLAN)


def test_targets_are_capped_at_epoch_limit_and_excess_is_redistributed_by_weight(mix):
    sources = {row.source: row for row in mix.sources.collect()}
    remaining = (
        sum(row.source_size for row in sources.values())
        - 3 * sources["small"].source_size
    )
    expected = {
        "hot": remaining / 6,
        "middle": remaining / 2,
        None: remaining / 3,
        "small": 3 * sources["small"].source_size,
    }
    assert {name: row.target for name, row in sources.items()} == pytest.approx(
        expected | {"unwanted": 0}
    )


def test_quotas_match_sequential_sainte_lague_apportionment(mix):
    sources = [row for row in mix.sources.collect() if row.weight]
    quotas = {(row.shard, row.source_no): row.blocks for row in mix.quotas.collect()}
    allocated, expected = Counter(), Counter()
    for block_index in range(sum(quotas.values())):
        candidates = [
            row
            for row in sources
            if allocated[row] < math.ceil(3 * row.source_size / 8)
        ]
        selected = max(
            candidates,
            key=lambda row: (
                Fraction(row.weight) / (2 * allocated[row] + 1),
                -row.source_no,
            ),
        )
        allocated[selected] += 1
        expected[block_index // 100, selected.source_no] += 1
    assert quotas == expected


def test_blocks_have_equal_size_and_tokens_are_unique_per_epoch(mix):
    slices = mix.slices.collect()
    tokens = [
        (row.seat, (row.doc_id, row.epoch, pos))
        for row in slices
        for pos in range(row.start, row.end)
    ]
    assert len({token for _, token in tokens}) == len(tokens)
    assert (
        sum(
            size != 8
            for size in Counter(block_index for block_index, _ in tokens).values()
        )
        <= 1
    )

    usage = mix.usage().collect()
    sampled_counts = Counter()
    for row in usage:
        sampled_counts[row.source, row.target] += row.taken
        assert (
            row.taken <= 3 * row.size
            and abs(row.taken - row.size * row.target / row.source_size) <= row.size
        )
    assert all(
        abs(total - target) <= 8 for (_, target), total in sampled_counts.items()
    )
    assert len(usage) == 538 and not uses_python_udf(mix.usage())


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    repartitioned_mix = mix_sources(docs.repartition(5), fixed_weights(WEIGHTS), PLAN)
    reseeded_mix = mix_sources(
        docs,
        fixed_weights(WEIGHTS),
        MixConfig(block_tokens=8, shard_blocks=100, seed=1),
    )
    assert set(repartitioned_mix.slices.collect()) == set(mix.slices.collect())
    assert set(reseeded_mix.quotas.collect()) == set(mix.quotas.collect())
    assert set(reseeded_mix.usage().collect()) != set(mix.usage().collect())


def test_edge_case_rows(spark):
    rows = [
        (1, "w " * 100_000, None, "b"),
        (2, "a b", "en", None),
        (2, "a b", "en", None),
        (3, None, "en", "Z"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "no id", "en", "c")])
    )
    mix = mix_sources(docs, cycling_weights([1, 2, 3]))
    usage = {row.doc_id: row for row in mix.usage().collect()}
    assert {n: (row.weight, row.target) for n, row in usage.items()} == {
        1: (2, 99_996),
        2: (3, 6),
        3: (1, 0),
    }
    assert (usage[1].taken, usage[2].taken, usage[3].taken) == (
        pytest.approx(99_996, abs=50),
        6,
        0,
    )
    mixed_df = mix.rows(docs)
    assert mixed_df.columns == docs.columns and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == {1: 1, 2: 3}
