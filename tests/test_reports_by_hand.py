"""Test reports against manually calculated results for a small marketplace dataset.

order  buyer (state)  purchased  items (seller's state)             delivery                 paid
o1     u1 (AA)        2 Jan      hammocks 120 (AA), velas 30 (BB)   4 days, 4 early          150.01
o2     u1 (BB)        30 Mar     hammocks 120 (AA)                  12 days, 2 late          100
o3     u3 (AA)        5 Mar      velas 10 (AA)                      shipped, not delivered   none
o4     u1 (AA)        2 Jan      none                                                        120
"""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.catalog import QUERIES
from tests.marketplace import feed, make_note, values, write_exports

JANUARY = date(2023, 1, 1)
MARCH = date(2023, 3, 1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    late_order = {
        "order_id": "o2",
        "customer_id": "c2",
        "purchased": "2023-03-30",
        "estimated": "2023-04-09",
    }
    late_order |= {
        "order_approved_at": "2023-03-30 06:00",
        "order_delivered_carrier_date": "2023-04-01",
    }
    open_order = {
        "order_id": "o3",
        "customer_id": "c3",
        "purchased": "2023-03-05",
        "estimated": "2023-03-20",
    }
    exports = write_exports(
        spark,
        tmp_path_factory.mktemp("by_hand"),
        raw_orders=[
            {},
            late_order | {"delivered": "2023-04-11"},
            open_order | {"order_status": "shipped", "delivered": None},
            {"order_id": "o4"},
        ],
        order_updates=[open_order | {"delivered": "2023-04-02"}, {"estimated": None}],
        raw_order_items=[
            {},
            {
                "order_item_id": 2,
                "product_id": "p2",
                "seller_id": "s2",
                "price": 25,
                "freight_value": 5,
            },
            {"order_id": "o2", "shipping_limit_date": "2023-03-31"},
            {"order_id": "o3", "product_id": "p2", "price": 10, "freight_value": 0},
            {"order_id": "unknown", "price": 1, "freight_value": 1},
        ],
        raw_order_payments=[
            {"payment_value": 100},
            {"payment_value": 50.01},
            {"order_id": "o2", "payment_value": 100},
            {"order_id": "o4"},
        ],
        raw_order_reviews=[{}, {"order_id": "o2", "review_score": 2}],
        raw_customers=[
            {},
            {
                "customer_id": "c2",
                "customer_zip_code_prefix": 2000,
                "customer_state": "bb",
            },
            *[
                {
                    "customer_id": "c3",
                    "customer_unique_id": "u3",
                    "customer_city": "Arco",
                }
            ]
            * 2,
        ],
        raw_sellers=[{}, {"seller_id": "s2", "seller_state": "BB"}],
        raw_products=[{}, {"product_id": "p2", "category": "velas"}],
        raw_geolocation=[
            {},
            {
                "geolocation_zip_code_prefix": 2000,
                "geolocation_lat": -11.0,
                "geolocation_state": "BB",
            },
        ],
        intelligence_feeds=[
            feed(
                make_note(),
                make_note(search_query="other"),
                make_note(entity_value="Hammocks"),
            )
        ],
    )
    return lambda name: QUERIES[name](spark, exports.folder.location)


def test_reconcile_payments(report):
    assert values(report("reconcile_payments")) == [
        ("o1", 2, 150, Decimal("150.01"), Decimal("0.01"), "balanced"),
        ("o2", 1, 120, 100, -20, "underpaid"),
        ("o3", 1, 10, 0, -10, "no_payment"),
        ("o4", 0, 0, 120, 120, "no_lines"),
    ]


def test_buyer_cohorts(report):
    assert values(report("buyer_cohorts")) == [
        (JANUARY, 0, 1, 1, 1, 150),
        (JANUARY, 2, 1, 1, 1, 120),
        (MARCH, 0, 1, 1, 1, 10),
    ]


def test_delivery_lanes(report):
    assert values(report("delivery_lanes")) == [
        ("AA", "AA", 2, 2, 1, 0, 130, 4, 0, 20 / 130),
        (
            "AA",
            "BB",
            1,
            1,
            1,
            pytest.approx(6371 * math.pi / 180),
            120,
            12,
            1,
            20 / 120,
        ),
        ("BB", "AA", 1, 1, 0, None, 30, 4, 0, 5 / 30),
    ]


def test_delivery_drilldown(report):
    metrics_by_group = {
        row[3:6]: row[6:] for row in values(report("delivery_drilldown"))
    }
    assert len(metrics_by_group) == 1 + (2 + 2 + 2) + (3 + 3 + 3) + 4
    assert metrics_by_group[None, None, None] == (3, 4, 1, 1 / 4, 20 / 3, -2)
    assert metrics_by_group["delivered", None, "AA"] == (1, 2, 0, 0, 4, -4)
    assert metrics_by_group["shipped", "unknown", None] == (1, 1, 0, 0, None, None)


def test_lateness_by_stage(report):
    assert values(report("lateness_by_stage")) == [
        (JANUARY, 2, 0, 0, 0, *[None] * 3),
        (MARCH, 2, 1, 0, 0, 6, 42, 240),
    ]


def test_order_update_effects(report):
    assert values(report("order_update_effects")) == [
        ("order_delivered_customer_date", 1, 0, 0),
        ("order_estimated_delivery_date", 0, 1, 0),
        ("order_status", 0, 0, 1),
    ]


def test_note_coverage(report):
    assert values(report("note_coverage")) == [
        ("customer_state", "AA", 0, 3, 160, "no_note"),
        ("customer_state", "BB", 0, 1, 120, "no_note"),
        ("product_category", "Hammocks", 1, 0, 0, "no_sales"),
        ("product_category", "hammocks", 2, 2, 240, "covered"),
        ("product_category", "unknown", 0, 2, 40, "no_note"),
    ]


def test_metrics_by_date_role(report):
    assert values(
        report("metrics_by_date_role"),
        "date_role",
        "quarter",
        "total_revenue",
        "total_orders",
    ) == [
        ("approval", None, 160, 2),
        ("approval", 1, 120, 1),
        ("carrier", None, 160, 2),
        ("carrier", 2, 120, 1),
        ("delivery", None, 10, 1),
        ("delivery", 1, 150, 1),
        ("delivery", 2, 120, 1),
        ("estimate", 1, 160, 2),
        ("estimate", 2, 120, 1),
        ("purchase", 1, 280, 3),
    ]


def test_raw_revenue_double_counts_duplicate_customers(report):
    assert report("raw_revenue_by_state").collect() == [
        ("AA", 170),
        ("bb", 120),
        (None, 2),
    ]


def test_research_targets(report):
    assert report("target_categories").collect() == [
        ("hammocks", "redes", 2, 240, 200, 40, 120, 3.5, 0.5, 40 / 240),
        ("unknown", "velas", 2, 40, 35, 5, 20, 5, 0, 5 / 40),
    ]
    assert report("target_states").collect() == [
        ("AA", 2, 3, 160, 135, 25, 80, 5, 4, 0, 25 / 160),
        ("BB", 1, 1, 120, 100, 20, 120, 2, 12, 1, 20 / 120),
    ]
    assert report("target_delivery_risk").collect() == [
        ("hammocks", "redes", 2, 240, 120, 3.5, 8, 0.5, 40 / 240)
    ]
    assert values(
        report("target_search_strings"),
        "left(intelligence_track, 3)",
        "target_no",
        "entity_value",
    ) == [
        ("del", 1, "hammocks"),
        ("geo", 1, "AA"),
        ("geo", 2, "BB"),
        ("pro", 1, "hammocks"),
        ("pro", 2, "unknown"),
    ]


def test_payment_mix_is_sorted_by_revenue(report):
    assert [row[:3] for row in report("payment_mix").collect()] == [
        ("boleto", 2, 270),
        ("missing", 1, 10),
    ]
