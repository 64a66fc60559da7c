"""Find items that share at least two baskets. Results are exact, without materializing large baskets' pairs as rows.

Small baskets are self-joined, producing fewer than `max_small_basket_size` / 2 rows per membership. For large baskets,
items with identical basket sets are first collapsed into an equivalence class (`kind`). The class-by-class matrix is
then partitioned into tiles. A task streams each tile's baskets through two bitmaps per class, which track the classes
it has co-occurred with at least once and at least twice.

A large basket therefore produces one row per tile it overlaps. With thousands of classes, that is only a few rows.
With millions of classes and sparse baskets, it approaches the number of pairs in the basket.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

SMALL_BASKET_SIZE = 32

# Average number of equivalence classes along each axis of a tile. A tile's two bitmaps use 8 MB.
TILE_SHAPE = (1024, 32768)


class CooccurrenceLinks(NamedTuple):
    """`counts` holds the `link_count` per linked `item`. `edges` is a subset of links that preserves connectivity."""

    counts: DataFrame
    edges: DataFrame


def find_cooccurrence_links(
    memberships: DataFrame,
    max_small_basket_size: int = SMALL_BASKET_SIZE,
    tile: tuple[int, int] = TILE_SHAPE,
) -> CooccurrenceLinks:
    """Find links between items in a (`basket`, `item`) DataFrame. The other arguments only affect performance."""
    members = checkpoint(memberships.distinct())
    members = checkpoint(
        lookup_join(
            members,
            members.groupBy("basket").count().filter("count > 1"),
            "basket",
            "inner",
        )
    )
    small, large = (
        members.filter(f"count {op} {max_small_basket_size}").drop("count")
        for op in ("<=", ">")
    )
    pairs = small.join(small.withColumnRenamed("item", "partner"), "basket").filter(
        "item < partner"
    )
    pairs = pairs.groupBy("item", "partner").count()

    item_classes = checkpoint(_group_equivalent_items(large))
    pairs = lookup_join(pairs, item_classes.select("item", "kind"), "item")
    pairs = checkpoint(
        lookup_join(
            pairs,
            item_classes.selectExpr("item AS partner", "kind AS other"),
            "partner",
        )
    )
    tile_results = checkpoint(
        _search_tiles(
            tile_rows(
                large,
                item_classes,
                pairs.select("kind", "other").dropna().distinct(),
                tile,
            )
        )
    )

    # Exclude pairs that share two large baskets, since they are already counted through their classes.
    pair_counts = lookup_join(
        pairs, tile_results.filter("shared IS NOT NULL"), ["kind", "other"]
    ).fillna(0, ["shared"])
    explicit_edges = checkpoint(
        pair_counts.filter("count + shared > 1 AND shared < 2").select(
            "item", "partner"
        )
    )
    class_link_counts = (
        tile_results.filter("links > 0")
        .groupBy("kind")
        .agg(expr("sum(links) - 1 AS links"))
    )
    large_basket_links = lookup_join(
        item_classes, class_link_counts, "kind", "inner"
    ).filter("links > 0")
    links = explicit_edges.selectExpr(
        "explode(array(item, partner)) AS item", "1L AS links"
    )
    counts = (
        links.union(large_basket_links.select("item", "links"))
        .groupBy("item")
        .agg(F.sum("links").alias("link_count"))
    )
    class_edges = tile_results.filter("shared IS NULL AND links IS NULL").select(
        "kind", "other"
    )
    edges = explicit_edges.union(class_edges).union(
        large_basket_links.select("item", "kind")
    )
    return CooccurrenceLinks(counts, edges.filter("item != partner"))


def _group_equivalent_items(large: DataFrame) -> DataFrame:
    """Assign each item a class ID (`kind`) and class size (`population`), using a 128-bit hash of its basket set.

    The class ID is the smallest item in the class.
    """
    basket_hash_expr = "struct(bit_xor(xxhash64(1, basket)) AS high, bit_xor(xxhash64(2, basket)) AS low) AS baskets"
    item_hashes = large.groupBy("item").agg(expr(basket_hash_expr))
    classes = item_hashes.groupBy("baskets").agg(
        F.min("item").alias("kind"), count("*").alias("population")
    )
    return lookup_join(item_hashes, classes, "baskets", "inner").drop("baskets")


def tile_rows(
    large: DataFrame, kinds: DataFrame, asked: DataFrame, tile: tuple[int, int]
) -> DataFrame:
    """Build each tile's input: one row per basket and one query row per pair in `asked`.

    Basket rows list their classes on the tile's row axis (`kinds`) and column axis (`others`).
    """
    kinds = kinds.filter("item = kind")
    num_classes = kinds.count()
    row_template, column_template = (
        f"pmod(xxhash64({{}}), {num_classes // axis_size + 1})" for axis_size in tile
    )
    members = lookup_join(large, kinds, "item", "inner")
    row_blocks = members.groupBy(
        "basket", expr(row_template.format("kind")).alias("row")
    ).agg(collect_list("kind").alias("kinds"))
    column_blocks = members.groupBy(
        "basket", expr(column_template.format("kind")).alias("column")
    )
    column_blocks = column_blocks.agg(
        collect_list(struct("kind", "population")).alias("others")
    )
    pair_queries = asked.selectExpr(
        f"{row_template.format('kind')} AS row",
        f"{column_template.format('other')} AS column",
        "*",
    )
    return union_all(
        [row_blocks.join(column_blocks, "basket").drop("basket"), pair_queries]
    )


def _search_tiles(rows: DataFrame) -> DataFrame:
    """Emit three row types per tile: link counts (`kind`, `links`), spanning edges between classes (`kind`, `other`),
    and queried pairs with their `shared` basket count, capped at two.
    """
    class_id_type = rows.schema["kind"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"kind {class_id_type}, other {class_id_type}, links long, shared long"
    )
    arrow_schema = to_arrow_schema(schema)

    # Nested functions are serialized by value, so executors don't need this package installed.
    def process_tile(tile):
        seen_once = defaultdict(int)
        seen_twice = defaultdict(int)
        bit_positions = {}
        class_sizes = []
        for row in tile:
            if row["kind"] is None:
                for other in row["others"]:
                    if bit_positions.setdefault(
                        other["kind"], len(bit_positions)
                    ) == len(class_sizes):
                        class_sizes.append(other["population"])
                bitmap = sum(
                    1 << bit_positions[other["kind"]] for other in row["others"]
                )
                for class_id in row["kinds"]:
                    seen_twice[class_id] |= seen_once[class_id] & bitmap
                    seen_once[class_id] |= bitmap
            elif (position := bit_positions.get(row["other"])) is not None:
                shared_count = sum(
                    seen.get(row["kind"], 0) >> position & 1
                    for seen in (seen_once, seen_twice)
                )
                yield {
                    "kind": row["kind"],
                    "other": row["other"],
                    "shared": shared_count,
                }
        column_classes = list(bit_positions)
        class_sizes = np.array(class_sizes)
        component_ids = np.arange(len(bit_positions))
        for class_id, bitmap in seen_twice.items():
            if bitmap:
                packed = np.frombuffer(
                    bitmap.to_bytes(len(column_classes) // 8 + 1, "little"), np.uint8
                )
                neighbors = np.flatnonzero(np.unpackbits(packed, bitorder="little"))
                neighbor_components = np.unique(component_ids[neighbors])
                component_ids[np.isin(component_ids, neighbor_components)] = (
                    neighbor_components[0]
                )
                yield {"kind": class_id, "links": int(class_sizes[neighbors].sum())}
                yield from (
                    {"kind": class_id, "other": column_classes[position]}
                    for position in neighbor_components
                )

    def process_partition(batches):
        tiles = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("row", "column"),
        )
        results = (result for _, tile in tiles for result in process_tile(tile))
        for _, chunk in groupby(
            enumerate(results), lambda indexed_result: indexed_result[0] >> 16
        ):
            yield pa.RecordBatch.from_pylist(
                [result for _, result in chunk], arrow_schema
            )

    # Basket rows have a null `kind`, so they sort before the query rows.
    partitioned = rows.repartition("row", "column").sortWithinPartitions(
        "row", "column", "kind"
    )
    return partitioned.mapInArrow(process_partition, schema)
