"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
import random
import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, connect_duckdb
from tests.marketplace import (
    FIRST_LOAD,
    SECOND_LOAD,
    make_arrow_table,
    frame,
    values,
    write_exports,
)
from tillhouse import cli
from tillhouse.jobs.facts import merge_order_updates
from tillhouse.jobs.full_load import run_load
from tillhouse.plans import views
from tillhouse.plans.star import StoredStar
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.store import Transaction, Warehouse
from tillhouse.specs import get_spec_sql
from tillhouse.streaming import dimensions, order_items, order_updates
from tillhouse.streaming.runner import (
    apply_batch_once,
    backfill,
    process_available_files,
)

JOBS = {
    "stream_daily_revenue": (order_items.daily_revenue_job, "daily_revenue"),
    "stream_order_states": (lambda _: order_updates.ORDER_STATES_JOB, "order_states"),
    "stream_overdue_alerts": (
        lambda _: order_updates.OVERDUE_ALERTS_JOB,
        "overdue_alerts",
    ),
    "stream_canonical_reviews": (lambda _: dimensions.REVIEWS_JOB, "dim_review"),
    "stream_intelligence_feeds": (
        lambda _: dimensions.NOTES_JOB,
        "dim_external_intelligence",
    ),
}


def assert_table_matches_sql(warehouse, table, data_dir, sql):
    columns = [
        column[0] for column in connect_duckdb(data_dir).execute(sql).description
    ]
    assert_matches_sql(warehouse.read(table).select(*columns), data_dir, sql)


def test_late_arriving_duplicate_with_lower_line_no_replaces_existing_item(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    job = order_items.daily_revenue_job(write_exports(spark, tmp_path / "exports"))
    (tmp_path / "landing").mkdir()
    for line_no, price, expected_revenue in ((5, 50, 50), (9, 90, 50), (1, 10, 10)):
        batch = make_arrow_table(
            "raw_order_items", [{"line_no": line_no, "price": price}]
        )
        pq.write_table(batch, tmp_path / "landing" / f"{line_no}.parquet")
        os.utime(tmp_path / "landing" / f"{line_no}.parquet", (0, line_no * 10**8))
        process_available_files(warehouse, job, str(tmp_path / "landing"))
        assert values(
            warehouse.read("daily_revenue"), "product_revenue", "total_orders"
        ) == [(expected_revenue, 1)]


def test_retry_loads_rejected_item_after_its_order_arrives(spark, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    items = make_arrow_table(
        "raw_order_items", [{}, {"order_id": "o2"}, {"order_id": "o3"}]
    )
    pq.write_table(items, tmp_path / "landing" / "items.parquet")
    initial_exports_dir = write_exports(spark, tmp_path / "before").folder.location
    updated_exports_dir = write_exports(
        spark, tmp_path / "after", raw_orders=[{}, {"order_id": "o2"}]
    ).folder.location

    stream_command = [
        "stream",
        "fact",
        str(tmp_path / "landing"),
        "--exports",
        initial_exports_dir,
    ]
    for command in (
        stream_command,
        ["retry-rejects", "--exports", updated_exports_dir],
    ):
        assert (
            cli.main(["--warehouse", warehouse.folder.location, *command], spark) == 0
        )
    assert values(warehouse.read("fact_order_items"), "order_id") == ["o1", "o2"]
    assert values(warehouse.read(order_items.REJECTED_ITEMS), "order_id", "reason") == [
        ("o3", "unknown_order")
    ]


@pytest.mark.parametrize("files, batches", [(1, 3), (2, 2), (7, 3)])
def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, data_root, warehouse, tmp_path, files, batches
):
    data_dir = data_root / "sf0.001"
    updates_df = Exports(spark, str(data_dir))["order_updates"]
    updates_df.repartition(files).write.parquet(str(tmp_path / "order_updates.parquet"))
    for _ in range(2):
        backfill(
            warehouse, order_updates.OVERDUE_ALERTS_JOB, Exports(spark, str(tmp_path))
        )
        assert warehouse.version() == batches
    assert_table_matches_sql(
        warehouse, "overdue_alerts", data_dir, get_spec_sql("stream_overdue_alerts")
    )
    with pytest.raises(RuntimeError, match="older than the warehouse"):
        apply_batch_once(
            warehouse, order_updates.OVERDUE_ALERTS_JOB, updates_df, batch_id=0
        )


def write_landing_file(landing_dir: Path, source: str, rows: list[dict]) -> str:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(source, rows), landing_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(landing_dir)


def get_partition_filters(df, column: str) -> set[str]:
    """Return the dates in the physical plan's partition filters on `column`."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        re.findall(
            r"\d{4}-\d\d-\d\d",
            " ".join(re.findall(rf"PartitionFilters: \[[^\]]*{column}[^\]]*", plan)),
        )
    )


def test_daily_revenue_includes_items_already_ingested_by_fact_stream(
    spark, warehouse, tmp_path
):
    exports = write_exports(spark, tmp_path / "exports")
    landing_dir = tmp_path / "landing"
    for item_id in (1, 2):
        write_landing_file(landing_dir, "raw_order_items", [{"order_item_id": item_id}])
        process_available_files(
            warehouse, order_items.fact_job(exports), str(landing_dir)
        )
        process_available_files(
            warehouse, order_items.daily_revenue_job(exports), str(landing_dir)
        )
        assert values(warehouse.read("daily_revenue"), "total_revenue") == [
            120 * item_id
        ]


def test_checkpoint_mismatch_raises_instead_of_skipping_batch(
    spark, warehouse, tmp_path
):
    process_available_files(
        warehouse,
        dimensions.REVIEWS_JOB,
        write_landing_file(tmp_path / "landing", "raw_order_reviews", [{}]),
    )
    restored = Warehouse(spark, str(tmp_path / "restored without its checkpoint"))
    with restored.transaction() as txn:
        txn.progress.update(warehouse.snapshot().progress)
    with pytest.raises(
        StreamingQueryException,
        match="isn't the one that the warehouse was loaded with",
    ):
        process_available_files(
            restored,
            dimensions.REVIEWS_JOB,
            write_landing_file(tmp_path / "landing", "raw_order_reviews", [{}]),
        )


def test_first_streamed_review_updates_fact_foreign_key(spark, warehouse, tmp_path):
    run_load(
        warehouse,
        write_exports(spark, tmp_path, raw_order_reviews=[]),
        FIRST_LOAD,
        ["dimensions", "fact"],
    )
    rows_before = values(
        warehouse.read("fact_order_items").drop("review_sk", "updated_at")
    )
    process_available_files(
        warehouse,
        dimensions.REVIEWS_JOB,
        write_landing_file(
            tmp_path / "landing", "raw_order_reviews", [{"review_score": 4}]
        ),
    )
    fact_df = warehouse.read("fact_order_items")
    assert values(
        fact_df.join(warehouse.read("dim_review"), "review_sk"), "review_score"
    ) == [4]
    assert values(
        views.sales_overview(StoredStar(warehouse.snapshot())), "average_review_score"
    ) == [4]
    assert values(fact_df.drop("review_sk", "updated_at")) == rows_before


def test_item_batch_prunes_partitions_by_purchase_month(
    spark, warehouse, tmp_path, monkeypatch
):
    orders = [
        {"order_id": f"o{month}", "purchased": f"2022-0{month}-05"}
        for month in (1, 2, 3)
    ]
    items = [{"order_id": order["order_id"], "line_no": 9} for order in orders]
    tables = {
        "raw_orders": orders,
        "raw_order_items": items,
        "order_updates": [{"purchased": "2022-07-05"}],
    }
    exports = write_exports(spark, tmp_path, **tables)
    scanned_partitions = []
    original_append = Transaction.append
    job = order_items.fact_job(exports)
    process_available_files(
        warehouse,
        job,
        write_landing_file(tmp_path / "landing", "raw_order_items", items),
    )
    with warehouse.transaction() as txn:
        merge_order_updates(txn, exports, SECOND_LOAD)

    def spy_append(txn, table, df, **options):
        scanned_partitions.extend(get_partition_filters(df, "purchase_month"))
        return original_append(txn, table, df, **options)

    monkeypatch.setattr(Transaction, "append", spy_append)
    process_available_files(
        warehouse,
        job,
        write_landing_file(tmp_path / "landing", "raw_order_items", [{"price": 1}]),
    )
    assert sorted(scanned_partitions) == ["2022-01-01", "2022-07-01"]
    assert values(warehouse.read("fact_order_items"), "product_revenue") == [
        1,
        100,
        100,
    ]


def test_update_deduplication_prunes_partitions_by_export_date(
    spark, warehouse, tmp_path
):
    updates = [{"exported_at": f"2023-04-0{day} 12:00"} for day in (1, 2, 3)]
    process_available_files(
        warehouse,
        order_updates.ORDER_STATES_JOB,
        write_landing_file(tmp_path / "landing", "order_updates", updates),
    )
    batch_df = frame(
        spark, "order_updates", [updates[0], updates[0] | {"update_id": 7}]
    )
    new_updates_df = order_updates.filter_new_updates(warehouse.snapshot(), batch_df)
    assert (
        get_partition_filters(new_updates_df, "export_date"),
        values(new_updates_df, "update_id"),
    ) == ({"2023-04-01"}, [7])
