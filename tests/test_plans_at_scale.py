"""Tests for physical plan properties that matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from tests.catalog import QUERIES
from tests.marketplace import FIRST_LOAD, settings, write_exports
from tillhouse import session
from tillhouse.jobs.full_load import run_load
from tillhouse.plans.fact import ParentTables, order_lines, sifted_items
from tillhouse.plans.star import StoredStar

LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "tillhouse.plans.queries"
]

# Lower Spark's size thresholds so that small test data is planned like terabyte-scale data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def get_query_plan(df, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_scanned_columns(plan: str) -> dict[str, set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\] .*?/(\w+)\.parquet\]", plan)
    return {table: set(re.findall(r"(\w+)#", columns)) for columns, table in scans}


def test_plans_have_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, data_root, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = session.map_concurrently(
            spark,
            lambda name: QUERIES[name](spark, str(data_root / "sf0.001")),
            LAZY_QUERIES,
        )
        for name, df in zip(LAZY_QUERIES, results):
            assert not re.search(
                "Python|Pandas|CartesianProduct|Broadcast", get_query_plan(df, capsys)
            ), name


def test_reports_prune_unused_tables_and_columns(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.001")
    trend_scans = get_scanned_columns(
        get_query_plan(QUERIES["monthly_trend"](spark, data_dir), capsys)
    )
    assert set(trend_scans) == {
        "raw_order_items",
        "raw_orders",
        "raw_customers",
        "raw_products",
        "raw_sellers",
    }
    assert trend_scans["raw_customers"] == {"customer_id"}
    assert "order_status" not in trend_scans["raw_orders"]
    category_scans = get_scanned_columns(
        get_query_plan(QUERIES["top_categories"](spark, data_dir), capsys)
    )
    assert category_scans["raw_products"] == {
        "line_no",
        "product_id",
        "product_category_name",
    }
    assert "review_comment_message" not in category_scans["raw_order_reviews"]


def test_latest_month_query_uses_partition_pruning(spark, data_root, capsys):
    plan = get_query_plan(
        QUERIES["latest_month_daily_revenue"](spark, str(data_root / "sf0.001")), capsys
    )
    assert re.search(r"PartitionFilters: \[.*purchase_month#\d+ = 2023-03-01", plan)
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(":")) == 4


def test_key_filter_is_pushed_down_to_customer_scan(spark, data_root, capsys):
    customers_df = QUERIES["dim_customer"](spark, str(data_root / "sf0.001"))
    assert "EqualTo(customer_id,x)" in get_query_plan(
        customers_df.filter("customer_id = 'x'"), capsys
    )


def test_key_filter_is_pushed_down_to_both_sides_of_stored_table_join(
    spark, warehouse, tmp_path, capsys
):
    run_load(
        warehouse, write_exports(spark, tmp_path), FIRST_LOAD, ["dimensions", "fact"]
    )
    star = StoredStar(warehouse.snapshot())
    for join_key, attribute in (
        ("order_id", "review_score"),
        ("product_sk", "product_category_name"),
    ):
        plan = get_query_plan(
            star.lines(join_key, attribute).filter(f"{join_key} = '7'"), capsys
        )
        assert plan.count(f"EqualTo({join_key},7)") == 2, plan


@pytest.mark.parametrize("build", [order_lines, sifted_items])
def test_all_fact_joins_split_skewed_partitions(spark, tmp_path, capsys, build):
    num_rows = 60_000
    base_exports = write_exports(spark, tmp_path)

    def generate_large_table(name: str, **overrides: str):
        df = (
            base_exports[name]
            .selectExpr("*", f"explode(sequence(1L, {num_rows})) AS n")
            .repartition(16)
        )
        path = str(tmp_path / f"many_{name}")
        select_exprs = [
            f"{overrides.get(column, column)} AS {column}"
            for column in base_exports[name].columns
        ]
        df.selectExpr(*select_exprs).write.parquet(path)
        return spark.read.parquet(path)

    def skewed_key_expr(salt: int) -> str:
        return f"md5(string(IF(pmod(hash(n, {salt}), 3) = 0, 1, n)))"

    unique_key_expr = "md5(string(n))"
    items_df = generate_large_table(
        "raw_order_items",
        line_no="n",
        order_item_id="n",
        order_id=skewed_key_expr(1),
        product_id=skewed_key_expr(2),
        seller_id=skewed_key_expr(3),
    )
    parent_key_dfs = (
        spark.range(1, num_rows + 1)
        .selectExpr(f"md5(string(id)) AS {entity}_id")
        .distinct()
        for entity in ("customer", "product", "seller")
    )
    with settings(spark, LARGE_SCALE_CONF):
        lines_df = build(
            items_df,
            ParentTables(
                generate_large_table(
                    "raw_orders",
                    order_id=unique_key_expr,
                    customer_id=skewed_key_expr(4),
                ),
                *parent_key_dfs,
            ),
        )
        counts_df = lines_df.selectExpr("count(product_id)", "count(customer_id)")
        assert counts_df.collect() == [(num_rows, num_rows)]
    plan = get_query_plan(counts_df, capsys)
    assert plan.count("Join(skew=true)") == 4, plan


class TestSharedFolder:
    @staticmethod
    def stand_in(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={session.CHECKPOINT_DIR: checkpoint_dir}
        )

    def test_uses_configured_checkpoint_dir(self):
        assert (
            session.get_shared_dir(self.stand_in("yarn", "hdfs:///scratch"))
            == "hdfs:///scratch"
        )

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_without_checkpoint_dir_raises(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_shared_dir(self.stand_in(master, None))
