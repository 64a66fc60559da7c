"""Near-duplicate detection using SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from tillhouse.llm.frames import join_deduplicated_docs
from tillhouse.llm.gray_index import PAGE_SIZE, find_near_duplicate_edges
from tillhouse.llm.words import null_to_empty
from tillhouse.operators.components import connected_components
from tillhouse.session import stored

HASH_SEED = 42

# Process hashes in batches to limit memory use: each takes 64 bytes when unpacked into bits.
HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle. Null text and text without words have fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`) a `fingerprint` and a `component_id`, the minimum id in its group.

    Groups are the connected components of fingerprints within Hamming distance `distance`. Fingerprints are
    deduplicated before the search, so a text takes one index entry no matter how many copies it has.

    Texts without words share fingerprint 0 and are matched like any others. Rows with the same id belong to the same
    group. Rows with a null id and any extra columns are ignored.
    """
    fingerprints = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = stored(fingerprints, "fingerprints")
    return fingerprints.join(
        fingerprint_groups(fingerprints, distance, page_size), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def fingerprint_groups(
    fingerprints: DataFrame, distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the `component_id` of each distinct `fingerprint` in `fingerprints` (`doc_id`, `fingerprint`)."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct",
    )
    similarity_edges = find_near_duplicate_edges(
        distinct.selectExpr("fingerprint AS id", "fingerprint"), distance, page_size
    )
    bounds = fingerprints.groupBy("doc_id").agg(
        F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")
    )
    same_id_edges = fingerprints.join(
        stored(bounds.filter("least != most"), "shared-ids"), "doc_id"
    ).select("fingerprint", "least")
    components = connected_components(
        stored(similarity_edges.union(same_id_edges), "links")
    ).toDF("fingerprint", "root")
    members = stored(distinct.join(components, "fingerprint"), "linked")
    component_ids = stored(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "smallest"
    )
    groups = distinct.join(
        members.drop("doc_id").join(component_ids, "root"), "fingerprint", "left"
    )
    return stored(
        groups.selectExpr(
            "fingerprint", "coalesce(component_id, doc_id) AS component_id"
        ),
        "groups",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest id in each near-duplicate group, breaking ties by smallest text."""
    representatives = near_duplicate_groups(docs, shingle_words, distance).filter(
        "doc_id = component_id"
    )
    return join_deduplicated_docs(
        docs, representatives.groupBy("doc_id").agg(count("*").alias("n_rows"))
    ).select("row.*")


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, `lower` and `split` only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
