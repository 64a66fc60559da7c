"""A Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share many bits, so each node of a tree over the sorted fingerprints stores
the masked bit pattern common to all its descendants. A search accumulates the distance to these patterns as it
descends, and prunes a subtree as soon as the total exceeds the maximum distance.

With a single tree, a search may use its whole distance budget near the root, and the number of nodes it visits then
grows with the cube of the depth. To avoid this, one tree is built for each of max_distance + 1 bit rotations. Two
near-duplicate fingerprints share the leading bits of at least one rotation, so each tree is searched only for pairs
whose leading bits match.

The lower levels are stored as pages, each searched within a task. The upper levels are DataFrames, traversed with joins
that produce the candidate page pairs. A dense cluster simply spans many pages; cluster size is not capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)

from tillhouse.llm.frames import with_prefix_sums
from tillhouse.session import stored

PAGE_SIZE = 8192
FAN_OUT = 8

# Maximum number of (fingerprint, node) pairs that a task examines in one step, which bounds its memory use.
MAX_FRONTIER_SIZE = 1 << 18


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return near-duplicate edges (`id`, `other`) for `fingerprints` (`id`, `fingerprint`).

    Both input columns must be unique. The edges form the same connected components as the full set of pairs within
    `max_distance` bits. Not every pair is returned: each task reduces its matches to one edge per fingerprint.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    lead_bits = min(64 // (max_distance + 1), 32)
    pages = stored(
        _build_pages(fingerprints, max_distance + 1, lead_bits, page_size), "pages"
    )
    pairs = _find_candidate_page_pairs(pages.drop("members"), max_distance)
    for side in ("left", "right"):
        member_exprs = [
            f"members.{field} AS {side}_{field}" for field in ("id", "code")
        ]
        pairs = pairs.join(
            pages.selectExpr("tree", f"node AS {side}", *member_exprs), ["tree", side]
        )

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                left_ids, left_codes, right_ids, right_codes = (
                    cell.values.to_numpy() for cell in pair
                )
                ids, id_indices = np.unique(
                    np.concatenate([left_ids, right_ids]), return_inverse=True
                )
                roots = np.arange(len(ids))
                for left, right in search_page(
                    left_codes, right_codes, max_distance, lead_bits
                ):
                    roots = _union_sets(
                        roots, id_indices[left], id_indices[len(left_ids) + right]
                    )
                has_edge = ids != ids[roots]
                yield pa.record_batch(
                    {"id": ids[has_edge], "other": ids[roots][has_edge]}
                )

    pairs = pairs.repartition("tree", "left", "right").select(
        "left_id", "left_code", "right_id", "right_code"
    )
    return pairs.mapInArrow(search_page_pairs, "id long, other long").distinct()


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's index in the reflected Gray sequence: the prefix XOR of its bits, from the highest."""
    return aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    )


def _build_pages(
    fingerprints: DataFrame, num_trees: int, lead_bits: int, page_size: int
) -> DataFrame:
    """Sort each tree's rotated codes in Gray order and split them into pages, the leaf nodes of the upper levels."""
    rotated = f"shiftleft(fingerprint, tree * {lead_bits}) | shiftrightunsigned(fingerprint, 64 - tree * {lead_bits})"
    codes = fingerprints.withColumn(
        "tree", explode(lit(list(range(num_trees))))
    ).selectExpr("tree", "id", f"{rotated} code")
    codes = codes.withColumn("rank", gray_rank(col("code")))
    # Flip the sign bit so that Spark's signed ordering matches the unsigned rank order.
    codes = codes.withColumns(
        {
            "lead": shiftrightunsigned("rank", 64 - lead_bits),
            "rank": expr("rank ^ shiftleft(1L, 63)"),
        }
    )
    # Range partitioning spreads a dense cluster across tasks. Materialising it fixes the partition boundaries.
    partitioned = stored(
        codes.repartitionByRange("tree", "rank").withColumn(
            "range", spark_partition_id()
        ),
        "codes",
    )
    indexed = with_prefix_sums(
        partitioned, ["tree"], col("range"), ["rank"], {"place": lit(1)}
    )
    return indexed.groupBy("tree", expr(f"place div {page_size} AS node")).agg(
        sort_array(collect_list(struct("rank", "id", "code"))).alias("members"),
        *_node_summary_columns("code", "code", "lead", "lead"),
    )


def _node_summary_columns(
    all_set: str, any_set: str, first_lead: str, last_lead: str
) -> list[Column]:
    """Return a node's summary aggregates. Its pattern is `all_set`, masked to the bits that match `any_set`."""
    return [
        bit_and(all_set).alias("all_set"),
        bit_or(any_set).alias("any_set"),
        F.min(first_lead).alias("first_lead"),
        F.max(last_lead).alias("last_lead"),
    ]


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the upper levels top-down, keeping the node pairs (`left` <= `right`) that may contain a match."""
    levels = [pages]
    max_node = pages.agg(F.max("node")).first()[0] or 0
    while max_node >= FAN_OUT:
        parents = levels[-1].groupBy("tree", expr(f"node div {FAN_OUT} AS node"))
        levels.append(
            stored(
                parents.agg(
                    *_node_summary_columns(
                        "all_set", "any_set", "first_lead", "last_lead"
                    )
                ),
                "level",
            )
        )
        max_node //= FAN_OUT
    pairs = pages.selectExpr("tree", "0L AS left", "0L AS right").distinct()
    min_distance = "bit_count((a.all_set & ~b.any_set) | (b.all_set & ~a.any_set))"
    for level in reversed(levels):
        for side, alias in (("left", "a"), ("right", "b")):
            children = level.selectExpr(
                "tree", f"node div {FAN_OUT} AS {side}", f"struct(*) AS {alias}"
            )
            pairs = pairs.join(children, ["tree", side])
        pairs = pairs.filter(
            f"a.node <= b.node AND a.last_lead >= b.first_lead AND {min_distance} <= {max_distance}"
        )
        pairs = stored(
            pairs.selectExpr("tree", "a.node AS left", "b.node AS right"), "pairs"
        )
    return pairs


def build_page_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the patterns and masks for each level of a page's tree, from the root down to the codes.

    A mask covers only the bits shared by a node's codes but not by its parent's, so every bit appears in exactly one
    mask on the path from the root to a code.
    """
    all_set, any_set, levels = codes, codes, []
    while len(all_set) > 1:
        pattern = all_set
        shared_bits = ~(all_set ^ any_set)
        starts = np.arange(0, len(all_set), FAN_OUT)
        all_set = np.bitwise_and.reduceat(all_set, starts)
        any_set = np.bitwise_or.reduceat(any_set, starts)
        levels.append(
            (
                pattern,
                shared_bits & np.repeat(all_set ^ any_set, FAN_OUT)[: len(shared_bits)],
            )
        )
    return [(all_set, ~(all_set ^ any_set)), *reversed(levels)]


def search_page(
    queries: np.ndarray, codes: np.ndarray, max_distance: int, lead_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, code) indices for the pairs within `max_distance` whose leading bits match."""
    queries = queries.view(np.uint64)
    levels = build_page_levels(codes.view(np.uint64))
    suffix_mask = np.uint64((1 << 64 - lead_bits) - 1)
    stack = [
        (
            0,
            np.arange(len(queries)),
            np.zeros(len(queries), int),
            np.zeros(len(queries), np.uint8),
        )
    ]
    while stack:
        depth, query_idx, node_idx, distances = stack.pop()
        patterns, masks = levels[depth]
        diff_bits = (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
        distances = distances + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(
            (distances <= max_distance) & (diff_bits <= suffix_mask)
        )
        if depth + 1 == len(levels):
            yield query_idx[candidates], node_idx[candidates]
            continue
        for start in range(0, len(candidates), MAX_FRONTIER_SIZE // FAN_OUT):
            parents = candidates[start : start + MAX_FRONTIER_SIZE // FAN_OUT]
            children = (node_idx[parents, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            in_bounds = children < len(levels[depth + 1][0])
            parents = np.repeat(parents, FAN_OUT)[in_bounds]
            stack.append(
                (depth + 1, query_idx[parents], children[in_bounds], distances[parents])
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair. `roots` maps every index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
