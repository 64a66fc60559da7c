import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.gray_index import (
    FAN_OUT,
    gray_rank,
    find_near_duplicate_edges,
    build_page_levels,
    search_page,
)
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.int64).view(np.uint64)
    return set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
            ).tolist(),
        )
    )


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, chains of small bit flips, and a dense cluster with a third of the total."""
    rng = random.Random(seed)

    def flip_random_bits(fingerprint, max_bits):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
        )

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    for _ in range(1200):
        fingerprints.append(flip_random_bits(rng.choice(fingerprints), 5))
    return list(
        map(
            signed,
            dict.fromkeys(
                fingerprints
                + [flip_random_bits(fingerprints[5], 4) for _ in range(800)]
            ),
        )
    )


def test_gray_rank_inverts_the_gray_code(spark):
    ranks = [*range(70), 2**63, 2**64 - 1, 0x9E3779B97F4A7C15]
    codes_df = spark.createDataFrame(
        [(signed(rank ^ rank >> 1),) for rank in ranks], "code long"
    )
    assert [
        row[0] for row in codes_df.select(gray_rank(col("code"))).collect()
    ] == list(map(signed, ranks))


def test_page_masks_cover_each_bit_once_and_search_matches_brute_force():
    fingerprints = np.array(sorted(generate_clustered_fingerprints(1)))
    levels = build_page_levels(fingerprints.view(np.uint64))
    for index in range(0, len(fingerprints), 37):
        assert (
            sum(
                int(masks[index // FAN_OUT**height])
                for height, (_, masks) in enumerate(reversed(levels))
            )
            == 2**64 - 1
        )
    actual_pairs = {
        pair
        for left, right in search_page(fingerprints, fingerprints, 3, lead_bits=0)
        for pair in zip(left, right)
    }
    assert actual_pairs == brute_force_near_pairs(fingerprints, 3)


@pytest.mark.parametrize(
    "distance, page_size", [(3, 16), (3, 8192), (4, 100), (0, 100)]
)
def test_connected_components_match_brute_force(spark, distance, page_size):
    fingerprints = generate_clustered_fingerprints(2)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "id long, fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, page_size).collect()
    pairs = brute_force_near_pairs(fingerprints, distance)
    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == reference_connected_components(range(len(fingerprints)), pairs)
    assert page_size < len(fingerprints) or len(edges) <= 4 * len(fingerprints) < len(
        pairs
    )


def test_deduplication_handles_edge_cases(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "One  two",
        "É b c",
        "é b c",
        "a b c d",
        long_text,
        long_text + " more",
        generate_text(2),
    ]
    rows = [
        *enumerate(texts),
        (11, generate_text(2)),
        (20, generate_text(3)),
        (20, generate_text(4)),
        (21, generate_text(4)),
        (None, "one"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    group_rows = near_duplicate_groups(docs_df).collect()
    assert sorted(row[:2] for row in group_rows) == sorted(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows[:-1]
    )
    duplicate_to_component = {
        row.doc_id: row.component_id
        for row in group_rows
        if row.doc_id != row.component_id
    }
    assert duplicate_to_component == {1: 0, 2: 0, 4: 3, 10: 9, 21: 20}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        3,
        5,
        6,
        7,
        8,
        9,
        11,
        20,
    ]
