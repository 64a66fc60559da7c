from datetime import date
from decimal import Decimal

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.comparison import assert_matches_sql
from tests.marketplace import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    feed,
    frame,
    values,
    write_exports,
)
from tillhouse.functions.parsing import NULL_TOKENS
from tillhouse.jobs import facts, full_load, summaries
from tillhouse.jobs.full_load import run_load
from tillhouse.jobs.upsert import upsert
from tillhouse.operators import joins
from tillhouse.operators.constraints import Table
from tillhouse.plans import notes
from tillhouse.plans.star import RawStar
from tillhouse.plans.tables import CORE_TABLES, FACT, TABLES
from tillhouse.quality.validation import Expectations, validate
from tillhouse.sources.exports import Exports, InputError
from tillhouse.sources.schemas import INPUT_SCHEMAS, business_fields
from tillhouse.sources.store import Warehouse
from tillhouse.specs import get_spec_sql

CORE_STAGES = ["dimensions", "fact"]


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def loaded(spark, sample, tmp_path_factory):
    """Return a warehouse whose load failed while writing the fact table and was then resumed."""
    location = str(tmp_path_factory.mktemp("loaded"))
    exports = Exports(spark, str(sample))

    def load_facts_then_fail(*args, **kwargs):
        facts.load_facts(*args, **kwargs)
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(full_load, "load_facts", load_facts_then_fail)
        run_load(Warehouse(spark, location), exports, FIRST_LOAD)
    warehouse = Warehouse(spark, location)
    assert not warehouse.snapshot().has(FACT.name)
    assert run_load(warehouse, exports, FIRST_LOAD) == [
        "fact",
        "validation",
        "notes",
        "views",
    ]
    return warehouse


class TestFullLoad:
    @pytest.mark.parametrize("name", TABLES)
    def test_stored_tables_match_spec_sql(self, spark, sample, loaded, name):
        columns = RawStar(Exports(spark, str(sample))).table(name).columns
        assert_matches_sql(
            loaded.read(name).select(*columns), sample, get_spec_sql(name)
        )

    def test_rerun_skips_completed_stages(self, spark, sample, loaded):
        version = loaded.version()
        assert run_load(loaded, Exports(spark, str(sample)), FIRST_LOAD) == ["views"]
        assert loaded.version() == version

    def test_totals_are_validated_with_one_cent_tolerance(self, loaded):
        actual_totals = values(
            loaded.read(FACT.name), "sum(product_revenue)", "sum(freight_value)"
        )[0]
        expected_totals = {
            "product_revenue": actual_totals[0] + Decimal("0.01"),
            "freight_value": actual_totals[1] - Decimal("0.02"),
        }
        checks = validate(
            loaded.snapshot(), Expectations({"dim_seller": 0}, expected_totals)
        )
        assert [check.check_name for check in checks if not check.passed] == [
            "dim_seller",
            "freight_value",
            "failures",
        ]
        assert checks[-1].actual == 2

    def test_csv_and_parquet_inputs_give_same_results(
        self, spark, sample, warehouse, tmp_path
    ):
        parquet_dir = tmp_path / "tables"
        parquet_dir.mkdir()
        for name in INPUT_SCHEMAS:
            # CSV can't distinguish strings such as NA from null, so replace them with null in both formats.
            table = pq.read_table(sample / f"{name}.parquet")
            rows = sorted(table.to_pylist(), key=lambda row: row.get("line_no", 0))
            rows = [
                {
                    column: value
                    for column, value in row.items()
                    if value not in NULL_TOKENS
                }
                for row in rows
            ]
            table = pyarrow.Table.from_pylist(rows, table.schema)
            pq.write_table(table, parquet_dir / f"{name}.parquet")
            csv_table = table.select([field.name for field in business_fields(name)])
            pyarrow.csv.write_csv(csv_table, tmp_path / f"{name}.csv")
        exports = Exports(spark, str(tmp_path))
        run_load(warehouse, exports, FIRST_LOAD, CORE_STAGES)
        for table in CORE_TABLES:
            columns = RawStar(exports).table(table.name).columns
            assert_matches_sql(
                warehouse.read(table.name).select(*columns),
                parquet_dir,
                get_spec_sql(table.name),
            )

    def test_missing_input_fails_before_first_stage(self, spark, sample, warehouse):
        with pytest.raises(InputError, match="intelligence_feeds is missing"):
            run_load(
                warehouse,
                Exports(spark, str(sample), {"intelligence_feeds": "absent.json"}),
                FIRST_LOAD,
            )
        assert warehouse.version() == 0

    def test_reload_changes_only_updated_at(self, spark, sample, tmp_path):
        warehouse = Warehouse(spark, str(tmp_path))
        for load_time in (FIRST_LOAD, SECOND_LOAD):
            run_load(warehouse, Exports(spark, str(sample)), load_time, CORE_STAGES)
        for table in CORE_TABLES:
            before_df = warehouse.snapshot(2).read(table.name)
            after_df = warehouse.read(table.name)
            assert values(after_df.drop("updated_at")) == values(
                before_df.drop("updated_at")
            )
            assert set(values(after_df, "created_at", "updated_at")) == {
                (FIRST_LOAD, SECOND_LOAD)
            }


class TestUpsert:
    TABLE = Table("things", ("id",), "sk", partition_by=("shelf",))

    @pytest.mark.parametrize(
        "broadcast_bytes",
        [joins.BROADCAST_BYTES, 0],
        ids=["small batch", "large batch"],
    )
    def test_upserts_rows_across_partitions(
        self, spark, tmp_path, monkeypatch, broadcast_bytes
    ):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
        warehouse = Warehouse(spark, str(tmp_path / "with space"))
        batches = [
            (range(0, 300), "int(id DIV 100)", (300, 0, 0, 0), [300]),
            (range(300, 330), "0", (30, 0, 0, 300), [300, 30]),
            (range(328, 333), "2", (3, 2, 2, 328), [300, 30, 5]),
            (range(9, 10), "1", (0, 1, 1, 332), [300, 30, 5, 1]),
            (range(9, 10), "2", (0, 1, 1, 332), [300, 30, 6]),
            (range(0), "1", (0, 0, 0, 333), [300, 30, 6]),
            (range(10, 50), "1", (0, 40, 40, 293), [333]),
            (range(1), "1", (0, 1, 1, 332), [333, 1]),
        ]
        expected_rows, surrogate_keys = {}, {}
        for batch_id, (ids, partition_expr, expected_counts, layer_sizes) in enumerate(
            batches
        ):
            batch_df = spark.range(ids.start, ids.stop).selectExpr(
                "id", f"{partition_expr} AS shelf", f"{batch_id} AS batch"
            )
            with warehouse.transaction() as txn:
                assert (
                    upsert(txn, self.TABLE, batch_df, FIRST_LOAD)[:4] == expected_counts
                )
            stored_df = warehouse.read("things")
            expected_rows |= {row.id: tuple(row) for row in batch_df.collect()}
            assert values(stored_df, "id", "shelf", "batch") == sorted(
                expected_rows.values()
            )
            assert warehouse.snapshot().partitions("things") == ["0", "1", "2"]
            assert [
                layer.rows for layer in warehouse.snapshot().tables["things"].layers
            ] == layer_sizes
            assert surrogate_keys.items() <= dict(values(stored_df, "id", "sk")).items()
            surrogate_keys = dict(values(stored_df, "id", "sk"))
            assert len(set(surrogate_keys.values())) == len(surrogate_keys)

        with warehouse.transaction() as txn:
            txn.compact("things")
        assert values(warehouse.read("things")) == values(stored_df)
        assert len(warehouse.read("things").inputFiles()) == 3

    def test_small_batch_of_random_keys_writes_only_upserted_rows(
        self, spark, warehouse
    ):
        table = Table("things", ("id",), "sk")
        with warehouse.transaction() as txn:
            initial_df = spark.range(0, 120_000, numPartitions=60).selectExpr(
                "md5(string(id)) AS id", "0 AS version"
            )
            upsert(txn, table, initial_df, FIRST_LOAD)
        initial_files = set(warehouse.read("things").inputFiles())
        with warehouse.transaction() as txn:
            batch_df = spark.range(0, 120_000, 400).selectExpr(
                "md5(string(id)) AS id", "1 AS version"
            )
            assert upsert(txn, table, batch_df, SECOND_LOAD)[:2] == (0, 300)
        stored_df = warehouse.read("things")
        assert len(initial_files) == 60 and initial_files < set(stored_df.inputFiles())
        assert spark.read.parquet(warehouse.folder.path("things")).count() == 120_300
        assert values(stored_df, "count(DISTINCT sk)", "count(1)", "sum(version)") == [
            (120_000, 120_000, 300)
        ]

    def test_last_upsert_in_transaction_wins(self, spark, warehouse):
        table = Table("things", ("id",))
        with warehouse.transaction() as txn:
            for num_rows, load_time in (
                (100, FIRST_LOAD),
                (10, SECOND_LOAD),
                (1, THIRD_LOAD),
            ):
                upsert(txn, table, spark.range(num_rows), load_time)
        counts_by_updated_at = values(
            warehouse.read("things").groupBy("updated_at").count()
        )
        assert counts_by_updated_at == [
            (FIRST_LOAD, 90),
            (SECOND_LOAD, 9),
            (THIRD_LOAD, 1),
        ]

    def test_task_retries_do_not_duplicate_keys_or_double_count_rows(
        self, spark, warehouse
    ):
        def fail_on_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("planned loss")

        batch_df = spark.range(0, 90_000, numPartitions=3).mapInArrow(
            fail_on_first_attempt, "id bigint"
        )
        with warehouse.transaction() as txn:
            assert upsert(txn, Table("things", ("id",), "sk"), batch_df, FIRST_LOAD)[
                :2
            ] == (90_000, 0)
        counts = values(
            warehouse.read("things"),
            "count(1)",
            "count(DISTINCT id)",
            "count(DISTINCT sk)",
        )
        assert counts == [(90_000,) * 3]


def test_summary_refresh_reflects_changed_purchase_dates(spark, warehouse, tmp_path):
    exports = write_exports(
        spark,
        tmp_path,
        raw_orders=[
            {"order_id": "moved", "purchased": "2022-11-30"},
            {"order_id": "still", "purchased": "2022-12-01"},
            {},
        ],
        raw_order_items=[{"order_id": "moved"}, {"order_id": "still"}, {}],
        order_updates=[
            {"order_id": "moved", "purchased": "2023-01-07"},
            {"order_id": "still", "customer_id": "gone"},
        ],
    )

    def refresh_and_read_summaries():
        with warehouse.transaction() as txn:
            for summary in summaries.SUMMARIES.values():
                summaries.refresh_summary(txn, summary)
        return [
            values(warehouse.read(name), summary.column, "total_orders", "touched")
            for name, summary in summaries.SUMMARIES.items()
        ]

    with warehouse.transaction() as txn:
        facts.load_lines(txn, exports, FIRST_LOAD)
    refresh_and_read_summaries()
    with warehouse.transaction() as txn:
        facts.merge_order_updates(txn, exports, SECOND_LOAD)
    daily_rows, monthly_rows = refresh_and_read_summaries()
    assert daily_rows == [
        (date(2022, 12, 1), 1, False),
        (date(2023, 1, 2), 1, False),
        (date(2023, 1, 7), 1, True),
    ]
    assert monthly_rows == [(date(2022, 12, 1), 1, False), (date(2023, 1, 1), 2, True)]
    assert refresh_and_read_summaries() == [daily_rows, monthly_rows]


def test_late_arriving_update_does_not_overwrite_newer_data(spark, warehouse, tmp_path):
    other_orders = [
        {"order_id": f"other {n}", "purchased": "2022-12-01"} for n in range(9)
    ]
    tables = {
        "raw_orders": [{}, *other_orders],
        "raw_order_items": [
            {},
            *({"order_id": order["order_id"]} for order in other_orders),
        ],
    }
    with warehouse.transaction() as txn:
        facts.load_lines(
            txn, write_exports(spark, tmp_path / "export", **tables), FIRST_LOAD
        )
    runs = [
        (None, "created", "created"),
        ("2023-04-09", "delivered", "delivered"),
        ("2023-04-02", "shipped", "delivered"),
    ]
    for exported_at, status, expected_status in runs:
        updates = [
            {
                "exported_at": exported_at,
                "order_status": status,
                "purchased": "2022-11-05",
            }
        ]
        with warehouse.transaction() as txn:
            exports = write_exports(
                spark, tmp_path / status, order_updates=updates, **tables
            )
            facts.merge_order_updates(txn, exports, SECOND_LOAD)
        assert values(
            warehouse.read(FACT.name).filter("order_id = 'o1'"), "order_status"
        ) == [expected_status]
    assert values(
        summaries.get_latest_month_daily_metrics(warehouse.snapshot()), "purchase_date"
    ) == [date(2022, 12, 1)]
