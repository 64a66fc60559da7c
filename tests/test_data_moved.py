"""Check that loads, streams and views shuffle and write only the columns they need."""

import re
from collections import defaultdict

import pytest

from tests.marketplace import FIRST_LOAD, SECOND_LOAD, settings, values, write_exports
from tillhouse.jobs.full_load import run_load
from tillhouse.jobs.upsert import upsert
from tillhouse.operators import joins
from tillhouse.operators.constraints import Table
from tillhouse.operators.merge import merge
from tillhouse.operators.profiling import column_profile
from tillhouse.plans.star import StoredStar
from tillhouse.sources import published, store
from tillhouse.sources.store import Transaction
from tillhouse.streaming.order_items import PreparedOrders, daily_revenue_job


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(plan: str, *columns: str) -> int:
    """Count the shuffle exchanges whose input includes all the given columns."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", input_columns))
        for input_columns in inputs
    )


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture the query plan of each write, keyed by table, with automatic broadcast joins disabled."""
    plans = defaultdict(list)
    original_write_layer = Transaction._write_layer

    def spy_write_layer(txn, table, df, *layout):
        plans[table].append(get_query_plan(df))
        return original_write_layer(txn, table, df, *layout)

    monkeypatch.setattr(Transaction, "_write_layer", spy_write_layer)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def test_full_fact_rows_are_shuffled_only_when_merging_with_existing_rows(
    spark, warehouse, tmp_path, writes
):
    exports = write_exports(spark, tmp_path)
    run_load(warehouse, exports, FIRST_LOAD, ["dimensions", "fact"])
    run_load(warehouse, exports, SECOND_LOAD, ["fact"])
    assert [
        count_shuffles(plan, "delivery_days") for plan in writes["fact_order_items"]
    ] == [0, 1]


def test_merge_matches_numeric_keys_exactly_and_detects_swapped_nulls(spark):
    schema = "k string, n long, a int, b int"
    target_df = spark.createDataFrame(
        [("x", n, 1, None) for n in range(-20, 40, 2)], schema
    )
    batch_df = spark.createDataFrame(
        [("x", n, *((None, 1) if n % 3 else (1, None))) for n in range(-20, 40)], schema
    )
    merged_df = merge(target_df, batch_df, ["k", "n"], compare=["a", "b"])
    expected = [
        (n, "inserted", False) if n % 2 else (n, "updated", n % 3 > 0)
        for n in range(-20, 40)
    ]
    assert values(merged_df, "n", "_action", "_changed") == expected


def test_batch_spanning_many_partitions_is_still_repartitioned(
    spark, warehouse, writes
):
    table = Table("things", ("id",), partition_by=("shelf",))
    batch_df = spark.range(60).selectExpr("id", "id AS shelf")
    with warehouse.transaction() as txn:
        upsert(txn, table, batch_df, FIRST_LOAD, is_cached=True)
    assert count_shuffles(writes["things"][0], "shelf") == 1


@pytest.mark.parametrize(
    "broadcast_bytes",
    [joins.BROADCAST_BYTES, 0],
    ids=["few hidden rows", "many hidden rows"],
)
def test_compaction_shuffles_full_rows_only_if_many_are_superseded(
    spark, warehouse, writes, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(store, "LEAST_FILE_ROWS", 1, raising=False)
    table = Table("things", ("id",), partition_by=("shelf",))
    expected = {}
    batches = [(0, 400, "nullif(id DIV 100, 3)"), (290, 310, "0L"), (300, 450, "5L")]
    for batch_id, (start, end, partition_expr) in enumerate(batches):
        batch_df = spark.range(start, end).selectExpr(
            f"{batch_id} AS batch", "id", f"{partition_expr} AS shelf"
        )
        with warehouse.transaction() as txn:
            upsert(txn, table, batch_df, FIRST_LOAD)
        expected |= {row.id: tuple(row) for row in batch_df.collect()}
    assert [layer.rows for layer in warehouse.snapshot().tables["things"].layers] == [
        450
    ]
    assert values(warehouse.read("things").drop("created_at", "updated_at")) == sorted(
        expected.values()
    )
    assert (count_shuffles(writes["things"][-1], "batch") == 0) == (broadcast_bytes > 0)


def test_daily_revenue_stream_writes_initial_fact_rows_without_shuffle(
    spark, warehouse, tmp_path, writes
):
    exports = write_exports(spark, tmp_path)
    with warehouse.transaction() as txn:
        daily_revenue_job(exports).apply(txn, exports["raw_order_items"], FIRST_LOAD)
    assert values(warehouse.read("daily_revenue"), "total_order_items") == [1]
    assert [
        count_shuffles(plan, "total_item_value") for plan in writes["fact_order_items"]
    ] == [0]


def test_orders_are_prefiltered_when_batch_exceeds_broadcast_threshold(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    orders = [{"order_id": f"o{i}"} for i in range(3000)]
    exports = write_exports(
        spark, tmp_path, raw_orders=orders, raw_order_items=orders[::10]
    )
    prepared = PreparedOrders(exports)
    prepared.update(warehouse.snapshot())
    candidate_ids = values(
        prepared.parents_of(warehouse.snapshot(), exports["raw_order_items"]).orders,
        "order_id",
    )
    assert {order["order_id"] for order in orders[::10]} <= set(candidate_ids) and len(
        candidate_ids
    ) < 400


def test_large_item_batches_overwrite_matching_fact_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    orders = [{"order_id": f"o{i}"} for i in range(500)]
    items = [
        order | {"price": price}
        for price, batch in ((1, orders[:300]), (1000, orders[200:]))
        for order in batch
    ]
    exports = write_exports(spark, tmp_path, raw_orders=orders, raw_order_items=items)
    job = daily_revenue_job(exports)
    for price in (1000, 1):
        with warehouse.transaction() as txn:
            job.apply(
                txn, exports["raw_order_items"].filter(f"price = {price}"), FIRST_LOAD
            )
    assert values(
        warehouse.read("daily_revenue"), "product_revenue", "total_order_items"
    ) == [(200_300, 500)]


@pytest.mark.parametrize("kind, most", [("bigint", 400), ("int", 3000)])
def test_prefilter_with_many_keys_preserves_all_matches(spark, monkeypatch, kind, most):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    target_df = spark.range(3000).selectExpr(
        "id", "string(id DIV 3) AS name", "id % 3 AS number"
    )
    batch_df = target_df.filter("id % 10 = 0").selectExpr(
        "nullif(name, '0') AS name", f"{kind}(number) AS number"
    )
    candidate_ids = values(
        joins.prefilter_by_batch_keys(
            target_df, batch_df.union(batch_df), "name", "number"
        ),
        "id",
    )
    assert (
        set(range(10, 3000, 10)) <= set(candidate_ids)
        and len(set(candidate_ids)) == len(candidate_ids) <= most
    )


def test_reload_does_not_shuffle_overwritten_values(spark, warehouse, writes):
    for comment_expr, expected_changed in (
        ("'first'", 0),
        ("IF(id < 3, 'second', 'first')", 3),
    ):
        with warehouse.transaction() as txn:
            batch_df = spark.range(10).selectExpr("id", f"{comment_expr} AS comment")
            assert (
                upsert(txn, Table("things", ("id",)), batch_df, FIRST_LOAD).changed
                == expected_changed
            )
    assert count_shuffles(writes["things"][1], "comment") == 1


def test_view_joins_reviews_only_when_score_is_selected(spark, warehouse, tmp_path):
    run_load(
        warehouse,
        write_exports(spark, tmp_path),
        FIRST_LOAD,
        ["dimensions", "fact", "views"],
    )
    monthly_revenue_df = spark.table("vw_monthly_revenue")
    assert "dim_review" not in get_query_plan(
        monthly_revenue_df.select("total_revenue", "total_orders")
    )
    assert "dim_review" in get_query_plan(
        monthly_revenue_df.select("average_review_score")
    )


def test_geographic_view_joins_geolocation_after_aggregation(
    spark, warehouse, tmp_path, writes
):
    run_load(
        warehouse,
        write_exports(spark, tmp_path),
        FIRST_LOAD,
        ["dimensions", "fact", "views"],
    )
    plan = get_query_plan(spark.table("vw_geographic_revenue"))
    assert (
        count_shuffles(plan, "latitude"),
        count_shuffles(plan, "latitude", "order_id"),
    ) == (1, 0)


def test_small_dimension_keys_are_resolved_without_shuffle(
    spark, warehouse, tmp_path, writes
):
    run_load(
        warehouse, write_exports(spark, tmp_path), FIRST_LOAD, ["dimensions", "fact"]
    )
    star = StoredStar(warehouse.snapshot())
    fact_df = warehouse.read("fact_order_items")
    lookups = {
        f"{dimension}_sk": {f"{dimension}_id": f"{dimension}_id"}
        for dimension in ("seller", "product")
    }
    resolved_df = star.resolve(fact_df.select("order_id", *lookups), lookups)
    assert count_shuffles(get_query_plan(resolved_df)) == 0
    assert values(resolved_df) == values(fact_df, "order_id", "seller_id", "product_id")


def test_published_table_read_avoids_anti_join_after_large_reload(spark, warehouse):
    def upsert_rows(size: int) -> None:
        with warehouse.transaction() as txn:
            upsert(
                txn,
                Table("things", ("id",)),
                spark.range(size).selectExpr("id", f"{size} AS size"),
                FIRST_LOAD,
            )

    upsert_rows(1000)
    published.publish_tables(warehouse.snapshot(), "reloaded_things", ["things"])
    for size, is_layered in ((10, True), (100, False)):
        upsert_rows(size)
        published_df = spark.table("reloaded_things.things")
        assert ("LeftAnti" in get_query_plan(published_df)) == is_layered
        assert values(published_df, "count(1)", f"count_if(size = {size})") == [
            (1000, size)
        ]


def test_load_shuffles_customers_once(spark, warehouse, tmp_path, writes):
    run_load(warehouse, write_exports(spark, tmp_path), FIRST_LOAD, ["dimensions"])
    assert [count_shuffles(plan) for plan in writes["dim_customer"]] == [1]


def test_profile_counts_duplicates_without_shuffling_column_values(spark):
    rows = [
        ("x", None, 0.0),
        ("x", None, -0.0),
        (None, "x", 0.0),
        ("", "x", 0.0),
        *[("x", "", float("nan"))] * 2,
    ]
    profile_df = column_profile(
        spark.createDataFrame(rows, "title string, message string, score double")
    )
    actual = values(
        profile_df, "column_name", "row_count", "duplicate_rows", "null_count"
    )
    assert actual == [("message", 6, 2, 2), ("score", 6, 2, 2), ("title", 6, 2, 1)]
    assert count_shuffles(get_query_plan(profile_df), "message") == 0
