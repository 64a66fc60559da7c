"""Tests for the data model's most error-prone rules, using hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.marketplace import feed, frame, make_note, values, write_exports
from tillhouse.operators.joins import DuplicateKeyError
from tillhouse.plans import dimensions, metrics, notes, questions, views
from tillhouse.plans.fact import (
    ParentTables,
    find_excluded_items,
    select_valid_lines,
    order_lines,
    select_rejected_items,
    sifted_items,
)
from tillhouse.plans.star import RawStar
from tillhouse.quality import raw_checks, raw_figures


def point(zip_code, city, latitude=0.0, state="AA"):
    location = {
        "geolocation_zip_code_prefix": zip_code,
        "geolocation_city": city,
        "geolocation_state": state,
    }
    return location | {"geolocation_lat": latitude}


class TestDimensions:
    def test_geolocation_uses_most_frequent_city_and_centroid(self, spark):
        points = [
            point(1, "São Bento", 1.0),
            point(1, "sao bento", 2.0),
            point(1, "Arco", 6.0),
            point(None, "Arco"),
        ]
        points += [point(2, city, float("nan")) for city in ("b", None, "a")]
        geolocation_df = dimensions.build_geolocation_dimension(
            frame(spark, "raw_geolocation", points)
        )
        actual = values(
            geolocation_df, "zip_code_prefix", "city", "latitude", "source_row_count"
        )
        assert actual == [(1, "sao bento", 3.0, 3), (2, "a", None, 3)]

    def test_customer_joins_geolocation_on_zip_city_and_state(self, spark, tmp_path):
        customers = [
            {
                "customer_id": "linked",
                "customer_city": " VILA AZÚL",
                "customer_state": "aa",
            },
            {"customer_id": "neighbour", "customer_city": "Arco"},
            {
                "customer_id": "no city",
                "customer_city": None,
                "customer_zip_code_prefix": 2,
            },
            {"customer_id": "no zip", "customer_zip_code_prefix": None},
            {"customer_id": "no zip"},
        ]
        exports = write_exports(
            spark,
            tmp_path,
            raw_customers=customers,
            raw_geolocation=[{}, point(2, None)],
        )
        actual = values(
            RawStar(exports).table("dim_customer"), "customer_id", "geolocation_zip"
        )
        assert actual == [
            ("linked", 1000),
            ("neighbour", None),
            ("no city", 2),
            ("no zip", None),
        ]

    def test_products_use_first_translation_and_rounded_volume(self, spark):
        def make_size_fields(length, height, width):
            return {
                "product_length_cm": length,
                "product_height_cm": height,
                "product_width_cm": width,
            }

        products = [
            {"product_id": "a", **make_size_fields(0.5, 0.5, 0.5)},
            {"product_id": "b", "category": None, **make_size_fields(10**9, 10**9, 1)},
            {"product_id": "c", "category": "Redes", **make_size_fields(1, None, 1)},
        ]
        translations = [{}, {"english": "nets"}, {"category": None, "english": "other"}]
        products_df = dimensions.build_product_dimension(
            frame(spark, "raw_products", products),
            frame(spark, "raw_category_translation", translations),
        )
        assert values(
            products_df,
            "product_id",
            *reversed(views.CATEGORY_ATTRIBUTES),
            "product_volume_cm3",
        ) == [
            ("a", "redes", "hammocks", Decimal("0.13")),
            ("b", "unknown", "other", None),
            ("c", "Redes", "unknown", None),
        ]

    def test_payment_summary_selects_primary_payment_type(self, spark):
        payment_rows = [
            ("o1", " Voucher", 10),
            ("o1", "vóucher", 10),
            ("o1", "credit_card", 20),
            ("o2", None, 5),
            ("o9", "x", 1),
        ]
        payments = [
            {
                "order_id": order_id,
                "payment_type": payment_type,
                "payment_value": amount,
            }
            for order_id, payment_type, amount in payment_rows
        ]
        orders_df = frame(
            spark,
            "raw_orders",
            [{"order_id": order_id} for order_id in ("o1", "o2", "o3")],
        )
        assert values(
            dimensions.build_payment_summary_dimension(
                orders_df, frame(spark, "raw_order_payments", payments)
            )
        ) == [
            ("o1", 3, 2, "voucher", 1, 40, True, True, False, False),
            ("o2", 1, 0, "missing", 1, 5, False, False, False, False),
            ("o3", 0, 0, "missing", 0, 0, False, False, False, False),
        ]

    def test_selects_one_canonical_review_per_order(self, spark):
        reviews = [
            {"review_id": "r2"},
            {"review_id": None},
            {"review_score": 9},
            {},
            {"review_id": "r0", "answered": None},
        ]
        reviews_df = dimensions.build_review_dimension(
            frame(spark, "raw_order_reviews", reviews)
        )
        assert values(reviews_df, "review_id", "review_score", "review_count") == [
            ("r1", 9, 5)
        ]


class TestFact:
    def test_is_late_compares_timestamps_and_delay_days_compares_dates(
        self, spark, tmp_path
    ):
        delivery_times = {"a": "2023-01-10 10:00", "b": "2023-01-10", "c": None}
        exports = write_exports(
            spark,
            tmp_path,
            raw_orders=[
                {"order_id": order_id, "delivered": delivered_at}
                for order_id, delivered_at in delivery_times.items()
            ],
            raw_order_items=[{"order_id": order_id} for order_id in delivery_times],
        )
        actual = values(
            RawStar(exports).lines(),
            "order_id",
            "is_late",
            "delay_days",
            "delivery_days",
        )
        assert actual == [
            ("a", True, 0, 8),
            ("b", False, 0, 8),
            ("c", None, None, None),
        ]

    def test_invalid_items_are_rejected_before_deduplication(self, spark, tmp_path):
        items = [
            {"product_id": "gone"},
            {"price": 7},
            {"price": 8},
            {"order_item_id": None, "order_id": None},
        ]
        items += [
            {"order_id": order_id, "seller_id": None}
            for order_id in ("gone", "o2", "o3")
        ]
        items += [{"order_id": "o3"}, {"order_id": "o4"}, {"order_id": "o4"}]
        orders = [
            {},
            {"order_id": "o2", "customer_id": None},
            {"order_id": "o3", "purchased": None},
        ]
        orders += [{"order_id": "o4", "estimated": None}]
        exports = write_exports(
            spark,
            tmp_path,
            raw_order_items=items,
            raw_orders=orders,
            raw_products=[{}, {}],
        )
        inputs = exports["raw_order_items"], ParentTables.from_exports(exports)

        lines_df = order_lines(*inputs)
        excluded_df = find_excluded_items(*inputs)
        assert values(lines_df, "line_no", "product_revenue") == [(2, 7)]
        assert dict(values(excluded_df, "line_no", "reason")) == {
            1: "unknown_product",
            3: "duplicate",
            4: "no_item_number",
            5: "unknown_order",
            6: "unknown_customer",
            7: "unknown_seller",
            8: "no_purchase_time",
            9: "no_estimate",
            10: "no_estimate",
        }
        assert values(select_valid_lines(sifted_items(*inputs))) == values(lines_df)
        assert values(select_rejected_items(sifted_items(*inputs))) == values(
            excluded_df.filter("reason != 'duplicate'")
        )

    def test_duplicate_order_id_raises(self, spark, tmp_path):
        exports = write_exports(
            spark, tmp_path, raw_orders=[{}, {"order_id": "o2"}, {"order_id": "o2"}]
        )
        with pytest.raises(DuplicateKeyError, match="o2"):
            RawStar(exports).table("fact_order_items")
        with pytest.raises(DuplicateKeyError, match="raw_orders"):
            raw_checks.lookup_cardinalities(exports, strict=True)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return exports for one state: a late 1-line order, an on-time 3-line order in another city, and an empty order."""
    late_order = {"order_id": "late", "customer_id": "c2", "delivered": "2023-04-02"}
    return write_exports(
        spark,
        tmp_path_factory.mktemp("shop"),
        raw_orders=[{}, late_order, {"order_id": "empty", "delivered": None}],
        raw_order_items=[
            *({"order_item_id": n, "product_id": f"p{n}"} for n in (1, 2, 3)),
            {"order_id": "late"},
        ],
        raw_customers=[{}, {"customer_id": "c2", "customer_city": "Arco"}],
        raw_products=[
            {},
            {"product_id": "p2", "category": "cestos"},
            {"product_id": "p3", "category": "velas"},
        ],
        raw_order_reviews=[
            {},
            {"order_id": "late", "review_score": 1},
            {"review_score": 3, "answered": None},
        ],
        intelligence_feeds=[
            feed(
                make_note(),
                make_note(search_query="rivals"),
                make_note(entity_value="Hammocks"),
            )
        ],
    )


class TestMeasures:
    def test_views_use_line_grain_and_profile_uses_order_and_review_grain(self, shop):
        shared_columns = ("average_order_value", "average_review_score")
        assert values(
            views.sales_overview(RawStar(shop)), *shared_columns, "late_delivery_rate"
        ) == [(240, 4, 0.25)]
        assert values(raw_figures.headline_figures(shop), *shared_columns) == [
            (400 / 3, 3)
        ]
        assert values(raw_checks.order_date_quality(shop), "late_percent") == [50]

    def test_top_states_averages_over_locations_and_metrics_over_lines(self, shop):
        assert values(questions.top_states(RawStar(shop)), "late_delivery_rate") == [
            0.5
        ]
        by_state_df = metrics.compute_metrics(
            RawStar(shop), ["late_delivery_rate"], ["customer_state"]
        )
        assert values(by_state_df) == [("AA", 0.25)]

    def test_untranslated_categories_are_grouped_separately_only_in_view(self, shop):
        english_column = views.CATEGORY_ATTRIBUTES[0]
        assert values(
            views.product_category_performance(RawStar(shop)), english_column
        ) == ["hammocks", "unknown", "unknown"]
        assert values(raw_figures.revenue_by_category(shop), english_column) == [
            "hammocks",
            "unknown",
        ]

    def test_category_intelligence_has_one_row_per_matching_note(self, shop):
        intelligence_df = views.product_category_intelligence(RawStar(shop))
        assert values(intelligence_df, "search_query", "total_revenue") == [
            ("outlook", 240),
            ("rivals", 240),
        ]

    @pytest.mark.parametrize(
        "where",
        ["Customer_City = 'arco' AND year = 2023", lambda: col("review_score") < 2],
    )
    def test_filter_can_reference_non_grouping_attributes(self, shop, where):
        condition = where() if callable(where) else where
        assert values(
            metrics.compute_metrics(RawStar(shop), [" Total_REVENUE "], where=condition)
        ) == [120]

    def test_date_role_defaults_to_purchase_and_can_be_overridden(self, shop):
        args = RawStar(shop), ["total_orders"], ["quarter"]
        assert values(metrics.compute_metrics(*args)) == [(1, 2)]
        assert values(metrics.compute_metrics(*args, date_role="delivery")) == [
            (1, 1),
            (2, 1),
        ]

    @pytest.mark.parametrize(
        "request_, message",
        [
            (
                {"names": ["profit"]},
                "Unknown metric 'profit'. Valid metrics: average_delivery_days, ",
            ),
            ({"names": []}, "at least one metric"),
            (
                {"names": ["total_orders"], "by": ["colour"]},
                "Unknown attribute 'colour'",
            ),
            (
                {"names": ["total_orders"], "date_role": "payday"},
                "Unknown date role 'payday'",
            ),
        ],
    )
    def test_invalid_request_raises_descriptive_error(self, shop, request_, message):
        with pytest.raises(ValueError, match=message):
            metrics.compute_metrics(RawStar(shop), **request_)

    def test_lists_and_explains_metrics(self):
        assert len(metrics.list_metrics()) == 9
        assert (
            metrics.explain_metric(" Freight_Ratio")["formula"]
            == "sum(freight_value) / sum(total_item_value)"
        )


class TestNotes:
    def test_validation_reports_first_violated_rule(self, spark):
        cases = [
            (3, "not_object", None),
            (None, "not_object", None),
            ([make_note()], "not_object", None),
            ('{"entity_type": "x"}', "not_object", None),
            ({}, "missing_fields", ", ".join(notes.NOTE_KEY)),
            (
                make_note(entity_value="\u00a0", search_query=None, source_urls=1),
                "missing_fields",
                "entity_value, search_query",
            ),
            (
                make_note(entity_type=1, source_titles="[]", source_urls=False),
                "not_container",
                "source_titles",
            ),
            (
                make_note(entity_type=[], entity_value=7, intelligence_track="gossip"),
                "not_text",
                "entity_type",
            ),
            (
                make_note(intelligence_track="Geographic_Logistics"),
                "unknown_track",
                None,
            ),
            (
                make_note(
                    intelligence_track=" geographic_logistics\n",
                    source_urls={},
                    source_titles=None,
                    mood=1,
                ),
                "valid",
                None,
            ),
        ]
        validated_df = notes.validate_items(
            frame(spark, "intelligence_feeds", [feed(*(item for item, _, _ in cases))])
        )
        assert [
            row[1:] for row in values(validated_df, "item_no", "verdict", "bad_fields")
        ] == [case[1:] for case in cases]

    def test_deduplication_keeps_latest_values_and_earliest_date(self, spark):
        legacy_note = make_note(
            entity_type="product_category_name_english",
            entity_value=" hammocks ",
            risk_or_challenge=" rain ",
        )
        feeds = [
            feed(
                make_note(market_summary="same time, lower id"),
                received_at="2023-04-09",
            ),
            feed(
                make_note(market_summary="earlier item"),
                legacy_note | {"market_summary": 5},
                received_at="2023-04-09",
            ),
            feed(
                make_note(market_summary="first", source_urls=["x"]),
                received_at="2023-04-02 23:30",
            ),
        ]
        notes_df = notes.build_note_dimension(frame(spark, "intelligence_feeds", feeds))
        actual = values(
            notes_df,
            "entity_type",
            "market_summary",
            "risk_or_challenge",
            "source_urls",
            "intelligence_date",
        )
        assert actual == [("product_category", None, " rain ", None, date(2023, 4, 2))]

    def test_source_urls_and_titles_are_paired_by_position(self, spark):
        items = [
            make_note(
                source_titles=['"A"', 2],
                source_urls=["a", "b", "c"],
                internal_metric_context={"total_revenue": 1e3},
            ),
            make_note(
                search_query="q",
                source_titles={"0": "A"},
                source_urls=["d"],
                internal_metric_context={"total_revenue": "7"},
            ),
            make_note(search_query="none", source_titles=[]),
        ]
        sources_df = notes.explode_note_sources(
            notes.build_note_dimension(
                frame(spark, "intelligence_feeds", [feed(*items)])
            )
        )
        assert values(
            sources_df, "source_url", "source_no", "source_title", "noted_revenue"
        ) == [
            ("a", 1, '"A"', 1000),
            ("b", 2, None, 1000),
            ("c", 3, None, 1000),
            ("d", 1, None, None),
        ]
