import csv
import gzip
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.marketplace import (
    make_arrow_table,
    feed,
    frame,
    make_note,
    settings,
    values,
    write_exports,
)
from tillhouse.plans.notes import validate_items, build_note_dimension
from tillhouse.sources import landed_csv
from tillhouse.sources.exports import Exports, InputError
from tillhouse.sources.feeds import explode_feed_items
from tillhouse.sources.json_lines import read_json_lines, write_json_lines
from tillhouse.sources.schemas import RAW_SCHEMAS, business_fields
from tillhouse.sources.store import ConcurrentLoadError, MissingTableError, Warehouse

REVIEW_COLUMNS = [field.name for field in business_fields("raw_order_reviews")]
SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def to_csv_text(columns, records, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def generate_edge_case_comments(rng: random.Random, count: int) -> list[str]:
    """Generate random synthetic comments from characters that commonly break CSV parsers."""
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "é",
        "🙂",
        "\u2028",
        "\ufeff",
        "$1",
        "#",
        "x",
    ]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(count)]


class TestLandedFiles:
    def test_reports_validation_status_per_file(self, spark):
        cases = [
            (
                "sellers",
                f'\ufeff\r\n{SELLER_HEADER},extra\r\n\r\na\n\n \n""',
                ("ok", None, 3),
            ),
            ("sellers", SELLER_HEADER, ("ok", None, 0)),
            (
                "sellers",
                "seller_state,SELLER_ID, seller_city,seller_zip_code_prefix",
                ("missing_columns", "seller_id, seller_city", None),
            ),
            (
                "sellers",
                None,
                ("missing_columns", SELLER_HEADER.replace(",", ", "), None),
            ),
            ("Sellers", SELLER_HEADER, ("unknown_dataset", None, None)),
            (None, SELLER_HEADER, ("unknown_dataset", None, None)),
        ]
        files_df = frame(
            spark,
            "csv_files",
            [{"dataset": dataset, "content": content} for dataset, content, _ in cases],
        )
        actual = values(
            landed_csv.validate_files(files_df),
            "file_id",
            "status",
            "missing_columns",
            "record_count",
        )
        assert [row[1:] for row in actual] == [expected for _, _, expected in cases]

    def test_round_trip_preserves_edge_case_comments(self, spark):
        rng = random.Random(4)
        files, expected = [], []
        for file_id in range(1, 31):
            comments = generate_edge_case_comments(rng, 15)
            content = to_csv_text(
                rng.sample(REVIEW_COLUMNS, len(REVIEW_COLUMNS)),
                [
                    {"review_comment_message": comment, "review_score": 3}
                    for comment in comments
                ],
                quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
                lineterminator="\r\n",
            )
            files.append({"dataset": "order_reviews", "content": content})
            expected += [
                (file_id, record_no, comment, 3)
                for record_no, comment in enumerate(comments, 1)
            ]
        reviews_df = landed_csv.read_reviews(frame(spark, "csv_files", files))
        assert (
            values(
                reviews_df,
                "file_id",
                "record_no",
                "review_comment_message",
                "review_score",
            )
            == expected
        )

    def test_handles_missing_fields_extra_fields_and_unescaped_quotes(self, spark):
        content = f'{SELLER_HEADER}\na,01037\nb,x,"NA",SP,surplus\nc,1,5" tall,a\rb\nd'
        sellers_df = landed_csv.read_records(
            frame(spark, "csv_files", [{"dataset": "sellers", "content": content}]),
            "sellers",
        )
        assert values(sellers_df, *SELLER_HEADER.split(","), "unreadable") == [
            ("a", 1037, None, None, []),
            ("b", None, None, "SP", ["seller_zip_code_prefix"]),
            ("c", 1, '5" tall', "a\rb", []),
            ("d", None, None, None, []),
        ]

    def test_reads_large_fields_and_files_without_truncation(self, spark):
        comment = 'say "no",\n' * 200_000
        content = to_csv_text(
            REVIEW_COLUMNS,
            [{"review_comment_message": comment}, *[{"review_score": 1}] * 50_000],
        )
        reviews_df = landed_csv.read_reviews(
            frame(
                spark, "csv_files", [{"dataset": "order_reviews", "content": content}]
            )
        )
        assert values(reviews_df, "review_score", "review_comment_message") == [
            (None, comment),
            *[(1, None)] * 50_000,
        ]


class TestFeeds:
    def test_payload_must_be_single_json_object_with_items_array(self, spark):
        # These payloads are intentionally malformed.
        malformed = [
            None,
            "",
            "null",
            "[]",
            "{}",
            '{"items": {}}',
            '{"items": "[]"}',
            '{"Items": []}',
            '[{"items": []}]',
        ]
        malformed += [
            '{"items": [1',
            '{"items": [1]} x',
            '{"items": []}{}',
            '{"items": []},{"items": [0]}]}',
        ]
        malformed += [
            "{'items': []}",
            '{"items": [NaN]}',
            '{"items": [1,]}',
            '{"items": [], "more": tru}',
        ]
        payloads = [
            *malformed,
            ' {"items": []}\n',
            '{"edition": {"items": 1}, "items": [null]}',
        ]
        items_df = explode_feed_items(
            frame(
                spark,
                "intelligence_feeds",
                [{"payload": payload} for payload in payloads],
            )
        )
        actual = [row[1:] for row in values(items_df, "feed_id", "readable", "item_no")]
        assert actual == [(False, None)] * len(malformed) + [(True, None), (True, 1)]

    def test_isolates_invalid_items_and_preserves_numeric_precision(self, spark):
        context = '{"huge": 1e400, "long": ' + "7" * 42 + ', "text": "]}\\""}'
        high_precision_item = json.dumps(
            make_note(internal_metric_context="here")
        ).replace('"here"', context)
        nested_item = json.dumps(make_note(source_urls=json.loads("[" * 60 + "]" * 60)))
        items = [
            '{"a": 1, "a": 2}',
            json.dumps(high_precision_item),
            high_precision_item,
        ]
        payloads = [
            f'{{"items": [{", ".join(items)}]}}',
            f'{{"items": [{nested_item}, 1]}}',
        ]
        validated_df = validate_items(
            frame(
                spark,
                "intelligence_feeds",
                [{"payload": payload} for payload in payloads],
            )
        )
        assert values(
            validated_df,
            "feed_id",
            "item_no",
            "verdict",
            "coalesce(internal_metric_context, source_urls)",
        ) == [
            (1, 1, "unreadable_item", None),
            (1, 2, "not_object", None),
            (1, 3, "valid", context),
            (2, 1, "valid", "[" * 60 + "]" * 60),
            (2, 2, "not_object", None),
        ]

    def test_reads_feed_from_json_file(self, spark, tmp_path):
        (tmp_path / "notes.json").write_text(
            json.dumps(
                json.loads(feed(make_note(market_summary="é"))["payload"]), indent=2
            )
        )
        feeds_df = Exports(spark, str(tmp_path), {"intelligence_feeds": "notes.json"})[
            "intelligence_feeds"
        ]
        assert values(build_note_dimension(feeds_df), "market_summary") == ["é"]


class TestExports:
    def test_reports_all_missing_inputs_and_columns(self, spark, tmp_path):
        orders = make_arrow_table("raw_orders", [{}]).drop_columns(
            ["customer_id", "order_status"]
        )
        pq.write_table(orders, tmp_path / "raw_orders.parquet")
        (tmp_path / "raw_sellers.csv").write_text(
            "seller_id,seller_city,seller_state,extra\n"
        )
        with pytest.raises(InputError) as exc_info:
            Exports(spark, str(tmp_path)).verify(
                ["raw_orders", "raw_sellers", "raw_products"]
            )
        assert "raw_orders lacks the columns customer_id, order_status" in str(
            exc_info.value
        )
        assert "raw_sellers lacks the columns seller_zip_code_prefix" in str(
            exc_info.value
        )
        assert "raw_products is missing" in str(exc_info.value)

    def test_drops_extra_columns(self, spark, tmp_path):
        exports = write_exports(spark, tmp_path)
        pq.write_table(
            make_arrow_table("raw_sellers", [{}]).add_column(0, "extra", [[1]]),
            tmp_path / "raw_sellers.parquet",
        )
        exports.verify(["raw_sellers"])
        assert exports["raw_sellers"].schema == RAW_SCHEMAS["raw_sellers"]

    def test_resolves_csv_columns_by_name(self, spark, tmp_path):
        records = [
            {
                "review_id": "a",
                "review_comment_message": 'two "fine"\nlines\\',
                "review_creation_date": "2018-01-02",
            },
            {
                "review_id": "b",
                "review_comment_message": "NA",
                "review_creation_date": "soon",
            },
        ]
        (tmp_path / "raw_order_reviews.csv").write_text(
            "\ufeff" + to_csv_text(REVIEW_COLUMNS[::-1], records, lineterminator="\n")
        )
        reviews_df = Exports(spark, str(tmp_path))["raw_order_reviews"]
        assert values(
            reviews_df, "review_id", "review_comment_message", "review_creation_date"
        ) == [
            ("a", 'two "fine"\nlines\\', datetime(2018, 1, 2)),
            ("b", None, None),
        ]

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_gzipped_csv_round_trip_preserves_comments(self, spark, tmp_path, line_end):
        comments = generate_edge_case_comments(random.Random(6), 500)
        records = [{"review_comment_message": comment} for comment in comments]
        text = to_csv_text(
            REVIEW_COLUMNS, records, quoting=csv.QUOTE_ALL, lineterminator=line_end
        )
        (tmp_path / "reviews.csv.gz").write_bytes(gzip.compress(text.encode()))
        reviews_df = Exports(
            spark, str(tmp_path), {"raw_order_reviews": "reviews.csv.gz"}
        )["raw_order_reviews"]
        actual = [
            comment
            for _, comment in values(reviews_df, "line_no", "review_comment_message")
        ]
        assert actual == comments

    def test_reads_multiline_fields_across_splits_with_per_file_headers(
        self, spark, tmp_path
    ):
        cities = [
            *generate_edge_case_comments(random.Random(7), 3000),
            "long\n" * 5000,
            "last",
        ]
        columns = SELLER_HEADER.split(",")
        csv_dir = tmp_path / "raw_sellers.csv"
        csv_dir.mkdir()
        for name, header, file_cities in (
            ("a", columns, cities[:2000]),
            ("b", ["extra", *columns[::-1]], cities[2000:]),
        ):
            (csv_dir / f"{name}.csv").write_bytes(
                to_csv_text(
                    header, [{"seller_city": city} for city in file_cities]
                ).encode()
            )
        (csv_dir / "c.csv").write_text(
            f'\n{SELLER_HEADER}\ns,40.0,5" tall,AA\ns,many,after,AA'
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
            exports = Exports(spark, str(tmp_path))
            actual = values(
                exports.with_unreadable("raw_sellers"),
                "line_no",
                "seller_city",
                columns[1],
                "unreadable",
            )
        assert [row[1] for row in actual] == [*cities, '5" tall', "after"]
        assert [row[2:] for row in actual[-2:]] == [(40, []), (None, [columns[1]])]

    def test_line_numbers_preserve_file_order_across_splits(self, spark, tmp_path):
        csv_dir = tmp_path / "with space" / "raw_sellers.csv"
        csv_dir.mkdir(parents=True)
        for name, zip_prefixes in (
            ("a.csv", range(500)),
            ("b.csv", range(500, 60_000)),
            ("c.csv", range(60_000, 61_000)),
        ):
            (csv_dir / name).write_text(
                SELLER_HEADER
                + "".join(f"\nseller,{prefix},some town,AA" for prefix in zip_prefixes)
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
            sellers_df = Exports(spark, str(csv_dir.parent))["raw_sellers"]
        numbered_rows = values(sellers_df, "line_no", "seller_zip_code_prefix")
        assert [prefix for _, prefix in numbered_rows] == list(range(61_000))
        assert len(dict(numbered_rows)) == 61_000


class TestJsonLines:
    def test_serializes_scalar_and_nested_types(self, spark, tmp_path):
        df = spark.sql(
            """SELECT 1.50BD AS `a.b`, DATE '2023-01-31' AS day, TIMESTAMP '2023-01-31 08:05:00Z' AS instant,
                      array(named_struct('at', TIMESTAMP_NTZ '2023-01-31 08:05:00.01', 'n', 2BD)) AS nested,
                      map(DATE '2023-02-01', 3.25BD) AS by_day, ' é\\n' AS text, string(NULL) AS nothing"""
        )
        (part_file,) = Path(write_json_lines(df, str(tmp_path))).glob("part-*")
        (line,) = part_file.read_text().splitlines()
        assert json.loads(line) == {
            "a.b": 1.5,
            "day": "2023-01-31",
            "instant": "2023-01-31T08:05:00+00:00",
            "nested": [{"at": "2023-01-31T08:05:00.010000", "n": 2.0}],
            "by_day": {"2023-02-01": 3.25},
            "text": " é\n",
            "nothing": None,
        }

    def test_export_overwrites_previous_output_only_on_success(self, spark, tmp_path):
        (tmp_path / "readme.txt").write_text("someone else's")
        for row_count in (3, 2):
            write_json_lines(spark.range(row_count), str(tmp_path))
        with pytest.raises(Exception, match="planned failure"):
            write_json_lines(
                spark.range(1).selectExpr("string(raise_error('planned failure'))"),
                str(tmp_path),
            )
        assert values(read_json_lines(spark, str(tmp_path))) == [0, 1]
        assert (tmp_path / "readme.txt").exists()


class TestStore:
    def test_multi_table_transactions_are_atomic(self, spark, warehouse):
        with warehouse.transaction() as txn:
            txn.write("a", spark.range(1))
            with pytest.raises(MissingTableError):
                warehouse.read("a")
        with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
            txn.write("a", spark.range(5))
            txn.write("b", spark.range(5))
            txn.progress["done"] = True
            raise KeyboardInterrupt
        snapshot = Warehouse(spark, warehouse.folder.location).snapshot()
        assert (values(snapshot.read("a")), snapshot.has("b"), snapshot.progress) == (
            [0],
            False,
            {},
        )

    def test_time_travel_reads_earlier_commits(self, spark, warehouse):
        for i in range(6):
            with warehouse.transaction() as txn:
                txn.append("a", spark.range(i, i + 1, numPartitions=1))
        reopened = Warehouse(spark, warehouse.folder.location)
        assert reopened.version() == 6
        assert values(reopened.snapshot(2).read("a")) == [0, 1]

    def test_append_supports_schema_evolution(self, spark, warehouse):
        with warehouse.transaction() as txn:
            txn.append("a", spark.sql("SELECT 1 AS x, 2 AS y"))
            txn.append("a", spark.sql("SELECT 3 AS z, 4 AS x"))
        assert values(warehouse.read("a")) == [(1, 2, None), (4, None, 3)]

    def test_unused_folders_excludes_retained_commits_and_open_transactions(
        self, spark, warehouse
    ):
        for _ in range(3):
            with warehouse.transaction() as txn:
                txn.write("a", spark.range(1))
        with warehouse.transaction() as open_txn:
            open_txn.write("a", spark.range(1))
            (first_layer,) = warehouse.snapshot(1).tables["a"].layers
            assert warehouse.unused_folders(commits_kept=2) == [
                warehouse.folder.path(f"a/write={first_layer.write}")
            ]

    def test_commit_metadata_stays_bounded_across_appends(self, spark, warehouse):
        for i in range(30):
            with warehouse.transaction() as txn:
                txn.append("a", spark.range(i, i + 1, numPartitions=1))
            assert len(txn.tables["a"].layers) <= 3
        assert values(warehouse.read("a")) == list(range(30))

    def test_concurrent_write_conflict_fails_later_commit(self, spark, warehouse):
        with pytest.raises(ConcurrentLoadError), warehouse.transaction() as slow_txn:
            slow_txn.write("a", spark.range(1))
            with Warehouse(spark, warehouse.folder.location).transaction() as fast_txn:
                fast_txn.write("a", spark.range(2))
        assert values(warehouse.read("a")) == [0, 1]
