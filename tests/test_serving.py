import json

import pytest
from tests.marketplace import FIRST_LOAD, values, write_exports
from tillhouse import cli
from tillhouse.jobs.facts import load_lines
from tillhouse.jobs.full_load import run_load
from tillhouse.plans.star import StoredStar
from tillhouse.serving import suite
from tillhouse.serving.adhoc import RejectedStatementError, select
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.json_lines import read_json_lines
from tillhouse.sources.store import Warehouse

SAVED_QUESTIONS = {
    "GQ001": "executive_kpis",
    "GQ002": "monthly_trend",
    "GQ003": "top_categories",
    "GQ004": "top_sellers",
    "GQ005": "worst_delivery_months",
    "GQ006": "by_review_score",
    "GQ007": "payment_mix",
    "GQ008": "top_states",
    "GQ009": "top_category_notes",
}


@pytest.fixture(scope="module")
def served(spark, data_root, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("served")))
    run_load(
        warehouse,
        Exports(spark, str(data_root / "sf0.01")),
        FIRST_LOAD,
        ["dimensions", "fact", "notes"],
    )
    return warehouse


class TestAdhocSql:
    @pytest.mark.parametrize(
        "statement",
        [
            "",
            " ; ",
            "-- only a comment",
            "SELECT 1; SELECT 2",
            "SELECT 1) UNION (SELECT 2",
            "DROP VIEW dim_date",
            "SET spark.sql.ansi.enabled = false",
            "CACHE TABLE dim_date",
            "CREATE TABLE copy AS SELECT 1",
            "WITH one AS (SELECT 1) INSERT INTO dim_date SELECT * FROM one",
            "FROM dim_date INSERT OVERWRITE DIRECTORY 'elsewhere' USING json SELECT *",
            "EXECUTE IMMEDIATE 'DROP VIEW dim_date'",
            "BEGIN DROP VIEW dim_date; END",
            "SELECT TRANSFORM(year) USING 'cat' FROM dim_date",
            "SELECT (SELECT Reflect('java.lang.System', 'gc'))",
            "WITH hidden AS (SELECT "
            + "1, " * 40
            + "java_method('java.lang.System', 'gc')) SELECT * FROM hidden",
            "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -3)",
            "SELECT 1 FROM dim_date WHERE exists(array(1), n -> try_reflect('java.lang.System', 'gc') IS NULL)",
            f"SELECT * FROM text.`{__file__}`",
            f"SELECT 1 FROM dim_date WHERE EXISTS (SELECT * FROM IDENTIFIER('text.`{__file__}`'))",
            "SELECT 1; -- note\n; SELECT 2",
        ],
    )
    def test_rejects_invalid_unsafe_or_multiple_statements(
        self, spark, served, statement
    ):
        with pytest.raises(RejectedStatementError):
            select(spark, statement, StoredStar(served.snapshot()))

    def test_rejects_non_warehouse_relations(self, spark):
        spark.range(3).createOrReplaceTempView("salaries")
        with pytest.raises(RejectedStatementError, match="only the warehouse's"):
            select(
                spark,
                "SELECT * FROM (WITH salaries AS (SELECT 1) SELECT * FROM salaries), salaries",
            )

    @pytest.mark.parametrize(
        "statement, rows",
        [
            ("SELECT * FROM dim_date", 100),
            ("select * from DIM_DATE limit 150;", 150),
            ("SELECT * FROM dim_date LIMIT 7 OFFSET 1", 7),
            ("SELECT 'drop; {limit} 3' FROM dim_date -- LIMIT 3", 100),
            ("SELECT * FROM (SELECT * FROM dim_date LIMIT 150)", 100),
            ("WITH days AS (SELECT * FROM dim_date) SELECT * FROM days LIMIT 150", 150),
            ("WITH dim_date AS (SELECT 1) SELECT * FROM dim_date", 1),
            ("SELECT * FROM vw_sales_overview", 1),
            ("FROM range(500) |> ORDER BY id |> LIMIT 150 |> SELECT id", 150),
            (
                "FROM range(500) |> LIMIT 150 |> WHERE id >= 0 |> EXTEND 1 AS one |> ORDER BY id",
                150,
            ),
            (
                "SELECT * FROM range(500) WHERE id IN (SELECT id FROM range(500) LIMIT 150)",
                100,
            ),
            ("SELECT 1; -- note; more", 1),
            ("SELECT '; -- text' /* ; */ ; /* note */", 1),
        ],
    )
    def test_only_top_level_limit_overrides_default_row_limit(
        self, spark, served, statement, rows
    ):
        assert select(spark, statement, StoredStar(served.snapshot())).count() == rows

    def test_preserves_session_temp_views(self, spark, served):
        spark.range(3).createOrReplaceTempView("dim_seller")
        assert (
            select(
                spark, "SELECT * FROM dim_seller", StoredStar(served.snapshot())
            ).count()
            == 100
        )
        assert spark.table("dim_seller").count() == 3


class TestSuite:

    @pytest.mark.parametrize(
        "name, text", [("suite.toml", ""), ("suite.json", '{"golden_queries": []}')]
    )
    def test_rejects_empty_suite(self, tmp_path, name, text):
        (tmp_path / name).write_text(text)
        with pytest.raises(ValueError, match="holds no questions"):
            suite.read_suite(str(tmp_path / name))

    def test_reads_yaml_suite(self, tmp_path):
        pytest.importorskip("yaml")
        (tmp_path / "suite.yml").write_text(
            "golden_queries:\n  - id: 1\n    expected_sql: SELECT 1;\n"
        )
        assert suite.read_suite(str(tmp_path / "suite.yml")) == [("1", "", "SELECT 1;")]


def test_cli_end_to_end(spark, tmp_path, capsys):
    exports_dir = write_exports(
        spark, tmp_path / "exports", order_updates=[{"delivered": "2023-02-01"}]
    ).folder.location

    def run_cli(*args, exit_code=0):
        assert (
            cli.main(["--warehouse", str(tmp_path / "warehouse"), *args], spark)
            == exit_code
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    run_cli("sql", "SELECT * FROM dim_date", exit_code=2)
    (tmp_path / "expected.json").write_text(
        '{"row_counts": {"fact_order_items": 1}, "totals": {"total_revenue": 120.00}}'
    )
    stage_args = [
        arg
        for stage in ("validation", "fact", "dimensions")
        for arg in ("--stage", stage)
    ]
    (load_result,) = run_cli(
        "load",
        "--exports",
        exports_dir,
        "--strict",
        "--expect",
        str(tmp_path / "expected.json"),
        *stage_args,
    )
    assert load_result["stages_run"] == ["dimensions", "fact", "validation"]
    assert run_cli("absorb-updates", "--exports", exports_dir) == [
        {"inserted": 0, "updated": 1}
    ]
    assert run_cli("audit") == run_cli("sql", "SELECT * FROM skipped_order_items") == []
    assert run_cli("metrics", "late_delivery_rate", "--by", "full_date") == [
        {"full_date": "2023-01-02", "late_delivery_rate": 1}
    ]
    assert run_cli("sql", "SELECT total_revenue FROM vw_sales_overview") == [
        {"total_revenue": 120}
    ]
    assert len(run_cli("metrics")) == 9
    assert run_cli("analyze", "percentiles")[0]["p50_days"] == 30
    assert run_cli("forecast", "lateness", "--since", "2023-01-01")[0]["is_late"]
    run_cli("refresh")
    run_cli("compact", "monthly_revenue")
    assert run_cli("sql", "SELECT total_orders FROM monthly_revenue") == [
        {"total_orders": 1}
    ]
    assert any(
        "monthly_revenue" in record["folder"]
        for record in run_cli("unused", "--commits-kept", "1")
    )
    assert run_cli("describe", "dim_review")[0]["natural_key"] == ["order_id"]
    run_cli("export", "vw_monthly_revenue", str(tmp_path / "months"))
    assert values(
        read_json_lines(spark, str(tmp_path / "months")), "month_start_date"
    ) == ["2023-01-01"]
