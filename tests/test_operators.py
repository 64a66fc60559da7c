import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.marketplace import values
from tillhouse.operators import constraints, overlap, profiling
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.joins import (
    DuplicateKeyError,
    lookup_join,
    semi_join,
    anti_join,
)
from tillhouse.operators.kmeans import Cluster, weighted_kmeans
from tillhouse.operators.merge import merge, with_surrogate_keys
from tillhouse.operators.overlap import find_cooccurrence_links
from tillhouse.operators.ranking import (
    filter_at_least_mean,
    first_per_key,
    desc_integer,
    rank_by,
)


def test_lookup_join_rejects_duplicate_key_even_if_unmatched(spark):
    df = create_small_dataframe(spark, [("a",)], "k string")
    lookup_df = create_small_dataframe(
        spark, [("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int"
    )
    with pytest.raises(DuplicateKeyError, match="k='b' is on 2 rows"):
        lookup_join(df, lookup_df, "k", validate=True)
    assert values(lookup_join(df, lookup_df.filter("v != 3"), "k", validate=True)) == [
        ("a", 1)
    ]


def test_null_join_keys_never_match(spark):
    left_df = create_small_dataframe(
        spark, [("a",), ("a",), ("b",), (None,)], "k string"
    )
    right_df = create_small_dataframe(spark, [("a",), ("a",), (None,)], "k string")
    assert values(semi_join(left_df, right_df, "k")) == ["a", "a"]
    assert values(anti_join(left_df, right_df, "k")) == [None, "b"]


def test_first_per_key_takes_all_columns_from_same_row(spark):
    rows = [
        ("a", -(2**63), "x", "x"),
        ("a", 7, None, "y"),
        ("a", None, "z", "z"),
        ("b", None, "w", None),
    ]
    df = create_small_dataframe(spark, rows, "k string, n bigint, u string, v string")
    first_df = first_per_key(
        df, ["k"], rank_by(desc_integer("n")), {"size": "count(1)"}, apart=["v"]
    )
    assert values(first_df) == [("a", 7, None, "y", 3), ("b", None, "w", None, 1)]


def test_filter_at_least_mean_compares_without_rounding(spark):
    amounts = [(Decimal("0.01"),), (Decimal("0.01"),), (Decimal("0.02"),), (None,)]
    assert values(
        filter_at_least_mean(
            create_small_dataframe(spark, amounts, "v decimal(38,2)"), "v"
        )
    ) == [Decimal("0.02")]


class TestMerge:
    COLUMNS = "k string, v string, n int"

    def test_batch_values_overwrite_stored_values_even_if_null(self, spark):
        stored_df = create_small_dataframe(
            spark, [("a", "old", 1), ("b", "old", 1)], self.COLUMNS
        )
        batch_df = create_small_dataframe(
            spark, [("b", None, 2), ("c", "new", 2)], self.COLUMNS
        )
        merged_df = merge(
            stored_df, batch_df, ["k"], keep=["n"], remember=["v"], compare=["v"]
        )
        assert values(merged_df) == [
            ("b", None, 1, "updated", True, "old"),
            ("c", "new", 2, "inserted", False, None),
        ]

    def test_ranked_merge_is_independent_of_arrival_order(self, spark):
        first_df, second_df = (
            create_small_dataframe(spark, [row], self.COLUMNS)
            for row in (("a", "first", 1), ("a", "second", 2))
        )
        for stored_df, batch_df in ((first_df, second_df), (second_df, first_df)):
            merged_df = merge(
                stored_df, batch_df, ["k"], rank="n", combine={"n": "old.n + new.n"}
            )
            assert values(merged_df) == [("a", "first", 3, "updated", False)]


def test_new_surrogate_keys_are_unique_and_above_existing_keys(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr(
        "id", "IF(id < 100, id + 1, NULL) AS sk"
    )
    keys = dict(with_surrogate_keys(df, "sk", after=100).select("id", "sk").collect())
    assert len(set(keys.values())) == 5000
    assert all(
        key == row_id + 1 if row_id < 100 else key > 100 for row_id, key in keys.items()
    )


def test_constraint_checks_report_every_violation(spark):
    rules = (*constraints.not_null("code"), constraints.max_length("code", 2))
    parent = constraints.Table("parent", ("name",), "sk", rules)
    child = constraints.Table(
        "child",
        ("n",),
        "id",
        (constraints.in_range("n", 1, 5),),
        {"a": "parent", "b": "parent"},
    )
    tables = {
        parent: create_small_dataframe(
            spark,
            [(1, "x", "AA"), (2, "y", None), (2, "y", "ABC")],
            "sk bigint, name string, code string",
        ),
        child: create_small_dataframe(
            spark,
            [(1, 1, 9, 2), (2, None, 9, None), (9, 6, 1, 8)],
            "id bigint, n int, a bigint, b bigint",
        ),
    }
    assert values(
        constraints.broken_rules(constraints.check_all_constraints(spark, tables))
    ) == [
        ("child", "a", "foreign_key", 2),
        ("child", "b", "foreign_key", 1),
        ("child", "n", "range", 1),
        ("parent", "code", "length", 1),
        ("parent", "code", "not_null", 1),
        ("parent", "name", "unique", 2),
        ("parent", "sk", "unique", 2),
    ]


def test_profile_counts_nan_as_missing_and_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "IF(id = 0, double('NaN'), 1D) AS x", "IF(id < 3, NULL, '') AS `odd name`"
    )
    assert values(profiling.column_profile(df)) == [
        ("odd name", 800, 2, 797, 3, Decimal("0.38")),
        ("x", 800, 2, 797, 1, Decimal("0.12")),
    ]


def test_duplicate_key_profile_reports_at_most_ten_offending_rows(spark):
    few_duplicates_df = create_small_dataframe(
        spark, [(None,), (None,), ("a",)], "k string"
    )
    profiles = {
        row.check_name: row
        for row in profiling.profile_duplicate_keys(
            {
                "few": few_duplicates_df,
                "many": spark.range(90).selectExpr("id % 30 AS k"),
            }
        ).collect()
    }
    assert tuple(profiles["few"]) == ("few", 3, 1, 1, ['{"k":null}'] * 2)
    assert tuple(profiles["many"])[1:4] == (90, 60, 30)
    assert len(profiles["many"].offending_rows) == 10


def test_orphan_examples_are_smallest_keys_in_native_type_order(spark):
    child_df = create_small_dataframe(
        spark, [(n,) for n in (100, 9, 9, 20, 1, None)], "k bigint"
    )
    parent_df = create_small_dataframe(spark, [(1,), (None,)], "k bigint")
    relationships = {
        "number": (child_df, parent_df),
        "text": (
            child_df.selectExpr("string(k) AS k"),
            parent_df.selectExpr("string(k) AS k"),
        ),
    }
    assert values(profiling.profile_orphan_keys(relationships, examples=2)) == [
        ("number", 3, ["9", "20"]),
        ("text", 3, ["100", "20"]),
    ]


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(900, 999))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    assert dict(
        connected_components(
            create_small_dataframe(spark, edges, "a int, b int")
        ).collect()
    ) == reference_connected_components(edges)


def assert_pairs_match_brute_force(spark, baskets, *args):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected_links = [pair for pair, count in pair_counts.items() if count > 1]
    memberships = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = find_cooccurrence_links(
        create_small_dataframe(spark, memberships, "basket int, item int"), *args
    )
    edges = list(map(tuple, result.edges.collect()))
    assert dict(result.counts.collect()) == Counter(
        item for link in expected_links for item in link
    )
    assert reference_connected_components(edges) == reference_connected_components(
        expected_links
    )
    return edges


@pytest.mark.parametrize(
    "small_basket, tile", [(1, (16, 50)), (4, (8, 8)), (1000, overlap.TILE_SHAPE)]
)
def test_cooccurrence_links_match_brute_force(spark, small_basket, tile):
    rng = random.Random(2)
    baskets = [
        rng.choices(range(120), k=rng.randint(1, 5)) + [0] * (n % 3 == 0)
        for n in range(150)
    ]
    baskets += [range(0, 60), range(30, 80), range(40, 100, 2), *[range(200, 210)] * 3]
    baskets += [range(300, 306), range(305, 311)]
    assert_pairs_match_brute_force(spark, baskets, small_basket, tile)


def test_tiling_distinct_large_baskets_produces_fewer_rows_than_input(
    spark, monkeypatch
):
    rng = random.Random(3)
    row_counts = []
    original_tile_rows = overlap.tile_rows
    baskets = [rng.sample(range(600), 150) for _ in range(400)]

    def spy_tile_rows(*args):
        row_counts.append((df := original_tile_rows(*args)).count())
        return df

    monkeypatch.setattr(overlap, "tile_rows", spy_tile_rows)
    assert len(
        assert_pairs_match_brute_force(spark, baskets)
    ) < 1200 and row_counts == [400]


@pytest.mark.parametrize("copies, size", [(3, 50_000), (500, 400)])
def test_large_baskets_are_not_exploded_into_pairs(spark, copies, size):
    result = find_cooccurrence_links(
        spark.range(copies * size).selectExpr(
            f"id DIV {size} AS basket", f"id % {size} AS item"
        )
    )
    assert values(result.counts.groupBy("link_count").count()) == [(size - 1, size)]
    assert result.edges.count() <= size


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(200, 2))
    weights = rng.integers(1, 9, 200)
    centroids = points[:4].copy()
    for _ in range(5):
        members = defaultdict(list)
        for index, point in enumerate(points):
            members[((centroids - point) ** 2).sum(axis=1).argmin()].append(index)
        centroids = np.array(
            [
                np.average(points[members[n]], axis=0, weights=weights[members[n]])
                for n in range(4)
            ]
        )
    expected = [
        (*centroids[n], len(members[n]), weights[members[n]].sum()) for n in range(4)
    ]

    df = create_small_dataframe(
        spark,
        [(*point, weight) for point, weight in zip(points, weights)],
        "x double, y double, weight bigint",
    )
    assert np.array(weighted_kmeans(df, points[:4].tolist(), 5)) == pytest.approx(
        np.array(expected)
    )


def test_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_clusters(spark):
    df = create_small_dataframe(
        spark, [(0.0, 0.0, 3)], "x double, y double, weight bigint"
    )
    assert weighted_kmeans(df, [(-1.0, 0.0), (1.0, 0.0)], 2) == [
        Cluster(0, 0, 1, 3),
        Cluster(1, 0, 0, 0),
    ]
