"""Compare approximate aggregates with exact results, and evaluate models on held-out orders and reviews."""

import bisect
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import connect_duckdb
from tests.marketplace import frame, values, write_exports
from tillhouse.analytics import comments, forecasts, queries, themes
from tillhouse.analytics.queries import DEFAULT_CUTOFF
from tillhouse.jobs.queries import assign_surrogate_keys
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.plans.star import RawStar
from tillhouse.quality.queries import approx_column_cardinality
from tillhouse.serving.queries import run_golden_queries
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.specs import expand_dependencies


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def large_sample(data_root):
    return data_root / "sf0.1"


def run_reference_query(data_dir, query, uses="described_lines"):
    return (
        connect_duckdb(data_dir)
        .execute(expand_dependencies(f"-- uses: {uses}\n{query}"))
        .fetchall()
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def roc_auc(rows):
    positives, negatives = (
        np.array([score for _, label, score in rows if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


class TestEstimates:
    def test_column_cardinalities(self, spark, large_sample):
        estimates = approx_column_cardinality(spark, str(large_sample)).collect()
        conn = connect_duckdb(large_sample)
        assert len(estimates) == 52
        for table, column, non_null_count, estimate in estimates:
            query = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
            [(count, distinct_count)] = conn.execute(query).fetchall()
            assert non_null_count == count and is_within_tolerance(
                estimate, distinct_count
            )

    def test_distinct_orders_and_buyers_at_every_cube_level(self, spark, large_sample):
        exact_rows = run_reference_query(
            large_sample,
            """SELECT product_category_name_english, month_start_date, count(*), count(DISTINCT order_id),
                      count(DISTINCT customer_unique_id)
               FROM described_lines GROUP BY CUBE (1, 2)""",
        )
        estimates = {
            row[:2]: row[2:]
            for row in queries.approx_distinct_orders(
                spark, str(large_sample)
            ).collect()
        }
        assert len(estimates) == len(exact_rows)
        for category, month, line_count, order_count, buyer_count in exact_rows:
            actual = estimates[category, month]
            assert (
                actual[0] == line_count
                and is_within_tolerance(actual[1], order_count)
                and is_within_tolerance(actual[2], buyer_count)
            )

    def test_percentiles_are_within_rank_tolerance(self, spark, large_sample):
        query = """SELECT customer_state, list(delivery_days) FROM described_lines
                       WHERE delivery_days IS NOT NULL GROUP BY 1"""
        days_by_state = {
            state: sorted(days)
            for state, days in run_reference_query(large_sample, query)
        }
        estimates = queries.approx_delivery_percentiles(
            spark, str(large_sample)
        ).collect()
        assert {state: size for state, size, *_ in estimates} == {
            state: len(days) for state, days in days_by_state.items()
        }
        for state, size, *percentiles in estimates:
            for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
                min_rank = bisect.bisect_left(days_by_state[state], value) + 1
                max_rank = bisect.bisect_right(days_by_state[state], value)
                tolerance = 0.005 * size + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * size <= max_rank + tolerance
                )


class TestEdgeCases:
    def test_cardinality_distinguishes_blank_empty_and_null(self, spark, tmp_path):
        sellers = [
            {"seller_city": city, "seller_state": None}
            for city in ("", " ", "a", "A", "a", None)
        ]
        write_exports(spark, tmp_path, raw_sellers=sellers, raw_orders=[])
        actual = {
            row[:2]: row[2:]
            for row in approx_column_cardinality(spark, str(tmp_path)).collect()
        }
        assert actual["raw_sellers", "seller_city"] == (5, 4)
        assert (
            actual["raw_sellers", "seller_state"]
            == actual["raw_orders", "order_id"]
            == (0, 0)
        )

    def test_counts_multi_category_order_once_and_ignores_null_buyer(
        self, spark, tmp_path
    ):
        write_exports(
            spark,
            tmp_path,
            raw_order_items=[{}, {}, {"order_item_id": 2, "product_id": "p2"}],
            raw_products=[{}, {"product_id": "p2", "category": None}],
            raw_customers=[{"customer_unique_id": None}],
        )
        totals_df = queries.approx_distinct_orders(spark, str(tmp_path)).filter(
            "month_start_date IS NULL"
        )
        expected = [(None, 2, 1, 0), ("hammocks", 1, 1, 0), ("unknown", 1, 1, 0)]
        assert values(totals_df.drop("month_start_date")) == expected

    def test_percentiles_include_negative_days_and_null_state(self, spark, tmp_path):
        delivery_dates = {
            "a": "2023-01-01",
            "b": "2023-01-05",
            "c": "2023-01-09",
            "d": None,
        }
        write_exports(
            spark,
            tmp_path,
            raw_orders=[
                {"order_id": order_id, "delivered": date}
                for order_id, date in delivery_dates.items()
            ],
            raw_order_items=[{"order_id": order_id} for order_id in delivery_dates],
            raw_customers=[{"customer_state": None}],
        )
        assert values(queries.approx_delivery_percentiles(spark, str(tmp_path))) == [
            (None, 3, 3, 7, 7)
        ]

    def test_hubs_require_finite_coordinates_and_customers(self, spark, tmp_path):
        latitudes = {
            1: 5.0,
            2: 6.0,
            3: 7.0,
            4: float("inf"),
            5: float("nan"),
            6: None,
            7: 8.0,
        }
        zip_codes = [3, 3, 2, 1, 4, 5, 6, 99, None]
        write_exports(
            spark,
            tmp_path,
            raw_geolocation=[
                {"geolocation_zip_code_prefix": z, "geolocation_lat": lat}
                for z, lat in latitudes.items()
            ],
            raw_customers=[
                {"customer_id": str(n), "customer_zip_code_prefix": z}
                for n, z in enumerate(zip_codes)
            ],
        )
        hubs = values(
            queries.delivery_hubs(spark, str(tmp_path)),
            "hub_no",
            "latitude",
            "customer_count",
        )
        assert hubs == [(1, 7, 2), (2, 5, 1), (3, 6, 1)]

    def test_surrogate_keys_skip_null_and_duplicate_ids(self, spark, tmp_path):
        write_exports(
            spark,
            tmp_path,
            order_updates=[
                {"order_id": order_id} for order_id in ("O1", "O1", "", None)
            ],
        )
        keys_df = assign_surrogate_keys(spark, str(tmp_path))
        assert [row[:3] for row in values(keys_df)] == [
            ("", 2, False),
            ("O1", 2, False),
            ("o1", 1, False),
        ]
        assert len(set(values(keys_df, "sk_after"))) == 3

    def test_golden_queries_pass_on_empty_exports(self, spark, tmp_path):
        write_exports(spark, tmp_path, **{name: [] for name in RAW_SCHEMAS})
        results = values(
            run_golden_queries(spark, str(tmp_path)), "status", "row_count"
        )
        assert results == [("PASS", 0)] * 8 + [("PASS", 1)]


def test_surrogate_keys_are_unique_and_stable_across_reloads(spark, sample):
    rows = assign_surrogate_keys(spark, str(sample)).collect()
    initial_ids, update_ids = (
        set(
            pq.read_table(sample / f"{name}.parquet")["order_id"]
            .drop_null()
            .to_pylist()
        )
        for name in ("raw_orders", "order_updates")
    )
    assert sorted(row[:3] for row in rows) == [
        (
            order_id,
            1 if order_id in initial_ids else 2,
            order_id in initial_ids and order_id in update_ids,
        )
        for order_id in sorted(initial_ids | update_ids)
    ]
    assert len({row.sk_after for row in rows} - {None}) == len(rows)
    assert all(
        row.sk_before == (row.sk_after if row.first_load == 1 else None) for row in rows
    )


def test_hubs_match_reference_weighted_kmeans(spark, sample):
    query = """SELECT latitude, longitude, count(*)
                   FROM dim_geolocation JOIN dim_customer ON geolocation_zip = zip_code_prefix
                   WHERE isfinite(latitude + longitude)
                   GROUP BY 1, 2, zip_code_prefix ORDER BY 3 DESC, zip_code_prefix"""
    demand = np.array(run_reference_query(sample, query, uses="dim_customer"))
    points, weights = demand[:, :2], demand[:, 2]
    centroids = points[:8]
    for _ in range(10):
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                np.average(points[nearest == n], axis=0, weights=weights[nearest == n])
                for n in range(8)
            ]
        )
    expected = [
        (n + 1, *centroids[n], (nearest == n).sum(), weights[nearest == n].sum())
        for n in range(8)
    ]
    assert np.array(values(queries.delivery_hubs(spark, str(sample)))) == pytest.approx(
        np.array(expected), abs=1e-6
    )


@pytest.fixture(scope="module")
def lateness(spark, sample):
    return values(queries.predict_late_delivery(spark, str(sample)))


class TestForecasts:
    def test_lateness_model_meets_auc_threshold_on_holdout(self, sample, lateness):
        holdout_query = "SELECT DISTINCT order_id, is_late FROM described_lines WHERE order_purchase_timestamp >= '2023-01-01'"
        assert [row[:2] for row in lateness] == sorted(
            run_reference_query(sample, holdout_query)
        )
        assert all(0 <= probability <= 1 for _, _, probability in lateness)
        assert roc_auc(lateness) >= 0.8

    def test_delivery_days_model_beats_mean_baseline_on_holdout(self, spark, sample):
        [(mean,)] = run_reference_query(
            sample,
            """SELECT avg(delivery_days) FROM (SELECT DISTINCT order_id, delivery_days FROM described_lines
               WHERE order_purchase_timestamp < '2023-01-01' AND order_delivered_customer_date < '2023-01-01')""",
        )
        delivered_df = queries.predict_delivery_days(spark, str(sample)).filter(
            "delivery_days IS NOT NULL"
        )
        actual, predicted = np.array(delivered_df.drop("order_id").collect()).T
        assert np.abs(actual - predicted).mean() <= 0.85 * np.abs(actual - mean).mean()

    def test_holdout_labels_do_not_leak_into_forecasts(
        self, spark, sample, tmp_path, lateness
    ):
        for name in RAW_SCHEMAS:
            table = pq.read_table(sample / f"{name}.parquet")
            if name == "raw_orders":
                orders = table.to_pylist()
                for order in orders:
                    if (
                        order["order_purchase_timestamp"] or datetime.min
                    ) >= DEFAULT_CUTOFF:
                        order.update(
                            order_delivered_customer_date=DEFAULT_CUTOFF - timedelta(1),
                            order_status="lost",
                        )
                table = pa.Table.from_pylist(orders, table.schema)
            pq.write_table(table, tmp_path / f"{name}.parquet")
        predictions = values(
            forecasts.forecast_lateness(
                RawStar(Exports(spark, str(tmp_path))), DEFAULT_CUTOFF
            )
        )
        assert [row[::2] for row in predictions] == [row[::2] for row in lateness]

    @pytest.mark.parametrize(
        "arrivals",
        [[], ["2022-05-04"], ["2022-05-04", "2022-06-01"]],
        ids=["none", "one", "two"],
    )
    def test_scores_orders_with_sparse_history_and_missing_features(
        self, spark, tmp_path, arrivals
    ):
        training_orders = [
            {
                "order_id": date,
                "purchased": "2022-05-01",
                "estimated": "2022-05-10",
                "delivered": date,
            }
            for date in arrivals
        ]
        exports = write_exports(
            spark,
            tmp_path,
            raw_orders=[{"delivered": None}, *training_orders],
            raw_order_items=[
                {"freight_value": None},
                *({"order_id": date} for date in arrivals),
            ],
            raw_customers=[{"customer_state": None}],
        )
        [(_, _, probability)] = values(
            forecasts.forecast_lateness(RawStar(exports), DEFAULT_CUTOFF)
        )
        [(_, _, days)] = values(
            forecasts.forecast_delivery_days(RawStar(exports), DEFAULT_CUTOFF)
        )
        assert 0 <= probability <= 1 and 0 <= days <= 31


class TestComments:
    def test_low_review_model_meets_auc_threshold_on_holdout(self, spark, sample):
        assert roc_auc(queries.predict_low_review(spark, str(sample)).collect()) >= 0.8

    def test_scores_all_commented_reviews_using_only_text(self, spark):
        # The review comments are synthetic.
        training = [(1, "torn again"), (5, "lovely again")] * 20
        holdout = [
            (1, "Torn!"),
            (None, "Torn!"),
            (9, "lovely"),
            (4, "unheard"),
            (3, "?"),
            (2, " \u00a0"),
            (2, None),
        ]
        reviews = [
            {
                "order_id": f"{created} {n}",
                "created": created,
                "review_score": score,
                "review_comment_message": text,
            }
            for created, examples in (("2022-12-31", training), ("2023-01-01", holdout))
            for n, (score, text) in enumerate(examples)
        ]
        predictions = values(
            comments.score_low_review_probability(
                frame(spark, "raw_order_reviews", reviews), DEFAULT_CUTOFF
            )
        )
        assert [is_low for _, is_low, _ in predictions] == [
            True,
            None,
            None,
            False,
            False,
        ]
        p_torn, p_torn_unlabeled, p_lovely, p_unseen_word, p_no_words = (
            probability for _, _, probability in predictions
        )
        assert (
            p_torn == p_torn_unlabeled > p_unseen_word == p_no_words == 0.5 > p_lovely
        )

    @pytest.mark.parametrize("score", [1, 5, None])
    def test_scores_are_constant_when_training_data_lacks_a_class(self, spark, score):
        # The review comments are synthetic.
        training_review = {
            "created": "2022-12-31",
            "review_score": score,
            "review_comment_message": "torn",
        }
        reviews = [
            *[training_review] * 50,
            *(
                {"order_id": text, "review_comment_message": text}
                for text in ("torn", "lovely")
            ),
        ]
        predictions_df = comments.score_low_review_probability(
            frame(spark, "raw_order_reviews", reviews), DEFAULT_CUTOFF
        )
        p_torn, p_lovely = values(predictions_df, "low_probability")
        assert 0 < p_torn == p_lovely < 1

    def test_recovers_synthetic_themes_per_category(self, spark, tmp_path):
        # The review comments are synthetic: each category has its own complaint vocabulary.
        rng = random.Random(5)
        cases = [
            ("p1", 1, "slow"),
            ("p2", 2, "torn"),
            ("p1", 5, "fine"),
            ("p2", 4, "fine"),
        ] * 150
        reviews = [
            {
                "order_id": str(n),
                "review_score": score,
                "review_comment_message": "hello "
                + " ".join(f"{stem}{rng.randrange(20)}" for _ in range(6)),
            }
            for n, (_, score, stem) in enumerate(cases)
        ]
        exports = write_exports(
            spark,
            tmp_path,
            raw_orders=[{"order_id": str(n)} for n in range(len(cases))],
            raw_order_items=[
                {"order_id": str(n), "product_id": case[0]}
                for n, case in enumerate(cases)
            ],
            raw_products=[{}, {"product_id": "p2", "category": "velas"}],
            raw_order_reviews=reviews,
        )
        dominant_df = themes.complaint_themes(RawStar(exports)).filter(
            "theme_weight > 0.8"
        )
        actual = values(
            dominant_df,
            "product_category_name_english",
            "complaint_count",
            "regexp_replace(theme_words, '[^a-z]', '')",
        )
        assert actual == [("hammocks", 150, "slow" * 6), ("unknown", 150, "torn" * 6)]

    @pytest.mark.parametrize("planted, vocabulary", [(1, 60), (4, 10), (6, 4)])
    def test_recovers_expected_number_of_themes(self, spark, planted, vocabulary):
        # The review comments are synthetic. Every tenth complaint mixes two themes, and some share a common word.
        rng = random.Random(6)
        stems = "slow torn wrong rude dear fake".split()[:planted]

        def generate_tokens(*theme_stems):
            theme_words = [
                f"{stem}{rng.randrange(vocabulary)}"
                for stem in theme_stems
                for _ in range(4)
            ]
            return list(
                {*theme_words, *(f"filler{rng.randrange(50)}" for _ in range(5))}
            )

        true_themes = [
            [stems[n % planted], *rng.sample(stems, int(n % 10 == 9))]
            for n in range(100 * planted)
        ]
        rows = [
            (n, True, generate_tokens(*review_stems) + ["bad"] * (rng.random() < 0.2))
            for n, review_stems in enumerate(true_themes)
        ]
        rows += [(-n, False, generate_tokens("fine")) for n in range(1, 900)]
        tokenized_df = create_small_dataframe(
            spark, rows, "order_id int, is_low boolean, words array<string>"
        )
        weights_df, labels_df = themes.find_themes(tokenized_df)
        pair_counts = Counter(
            (true_themes[n][0], theme)
            for n, theme, weight in weights_df.collect()
            if weight > 0.5 and len(true_themes[n]) == 1
        )
        assert (
            labels_df.count()
            == len({theme for (_, theme), _ in pair_counts.most_common(planted)})
            == planted
        )
        assert (
            sum(count for _, count in pair_counts.most_common(planted))
            >= 0.95 * 90 * planted
        )

    def test_theme_weights_cover_all_complaints_and_sum_to_one(self, spark, sample):
        query = r"""SELECT product_category_name_english, count(DISTINCT order_id), 1 FROM described_lines
                        WHERE review_score IN (1, 2) AND regexp_matches(
                            concat(review_comment_title, review_comment_message), '[^\s\pZ]')
                        GROUP BY 1"""
        themes_df = queries.review_complaint_themes(spark, str(sample))
        totals_df = themes_df.groupBy(themes_df.columns[0], "complaint_count").agg(
            F.round(F.sum("theme_weight"), 9)
        )
        assert values(totals_df) == sorted(run_reference_query(sample, query))

    def test_single_complaint_has_no_theme(self, spark, tmp_path):
        exports = write_exports(
            spark,
            tmp_path,
            raw_order_reviews=[{"review_score": 1, "review_comment_message": "no"}],
        )
        assert values(themes.complaint_themes(RawStar(exports))) == [
            ("hammocks", 0, None, 1, 1, 1, 0)
        ]


def test_forecast_matches_historical_delivery_duration(spark, tmp_path):
    training_orders = [
        {"order_id": str(n), "purchased": "2000-01-03", "delivered": "2014-01-03"}
        for n in range(5)
    ]
    items = [{"order_id": order["order_id"]} for order in training_orders]
    exports = write_exports(
        spark, tmp_path, raw_orders=[*training_orders, {}], raw_order_items=[*items, {}]
    )
    predictions_df = forecasts.forecast_delivery_days(RawStar(exports), DEFAULT_CUTOFF)
    assert values(predictions_df, "predicted_days") == [pytest.approx(5114, abs=1)]
