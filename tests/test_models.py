"""Tests for model holdout accuracy, data leakage and handling of malformed rows."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from starhaul.definitions import sql_definition
from starhaul.functions.dates import parse_date
from starhaul.models import customers, lateness, orders, queries
from starhaul.models.advice import recommend_shipping_modes
from starhaul.models.demand import category_forecast
from starhaul.models.fitting import DEFAULT_CUTOFF
from starhaul.models.recommendations import PRIOR_PURCHASES, recommend_products
from starhaul.session import overridden
from starhaul.sources.tables import open_star
from tests.builders import make_staging_df, table
from tests.compare import assert_same_rows, run_sql

UNSHIPPED = {"late_delivery_risk": 0, "days_for_shipping_real": None}


def query_staged_lines(data_dir, query):
    """Run a SQL query against ``lines`` (staged lines with a parseable order date) and return its rows."""
    lines_sql = f"SELECT *, ordered_at >= '{DEFAULT_CUTOFF}' AS later FROM ({sql_definition('timed_lines')})"
    return run_sql(
        data_dir, f"WITH lines AS ({lines_sql} WHERE ordered_at IS NOT NULL) {query}"
    )[1]


def area_under_roc(labels, scores):
    is_positive = np.array(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def filter_before_cutoff(staging_df):
    return staging_df.where(parse_date("order_date") < DEFAULT_CUTOFF)


@pytest.fixture(params=["large", "messy"])
def data(request, large_dir, messy_dir):
    """Return a data directory and whether it has enough signal to measure accuracy."""
    return (large_dir, True) if request.param == "large" else (messy_dir, False)


@pytest.mark.parametrize(
    ("model", "outcome", "least_area"),
    [
        (queries.late_delivery_model, "late_delivery_risk = 1", 0.70),
        (queries.fraud_order_model, "order_status = 'FRAUD'", 0.75),
    ],
)
def test_order_risk_models_score_holdout_orders(
    spark, data, tmp_path, model, outcome, least_area
):
    data_dir, has_signal = data
    rows = model(spark, data_dir, str(tmp_path / "model")).collect()
    expected_sql = f"""SELECT order_id, coalesce(bool_or({outcome}), false)::INTEGER FROM lines
                   WHERE order_id IS NOT NULL GROUP BY 1 HAVING bool_and(later)"""
    assert_same_rows(
        [row[:2] for row in rows], query_staged_lines(data_dir, expected_sql)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert PipelineModel.load(str(tmp_path / "model")).stages
    if has_signal:
        assert (
            area_under_roc([row[1] for row in rows], [row.risk for row in rows])
            >= least_area
        )


def test_shipping_days_model_outperforms_schedule(spark, data):
    data_dir, has_signal = data
    rows = queries.shipping_days_model(spark, data_dir).collect()
    expected_sql = """SELECT order_id, max(days_for_shipment_scheduled), max(days_for_shipping_real) FROM lines
                  WHERE order_id + days_for_shipment_scheduled + days_for_shipping_real IS NOT NULL
                  GROUP BY 1 HAVING bool_and(later)"""
    assert_same_rows(
        [row[:3] for row in rows], query_staged_lines(data_dir, expected_sql)
    )
    _, scheduled, actual, predicted = np.array(rows).T
    assert (predicted >= 0).all()
    if has_signal:
        assert abs(predicted - actual).mean() <= 0.95 * abs(scheduled - actual).mean()


def test_order_features_have_no_target_leakage(spark, messy_dir):
    staging_df = open_star(spark, messy_dir).staging
    outcome_cols = [
        "days_for_shipping_real",
        "shipping_date",
        "delivery_status",
        "late_delivery_risk",
        "order_status",
    ]
    masked_df = staging_df.withColumns(
        {
            name: lit(None).cast(staging_df.schema[name].dataType)
            for name in outcome_cols
        }
    )
    columns = ["order_id", *orders.DELAY_FEATURES, *orders.FRAUD_FEATURES]
    assert_same_rows(
        *(
            orders.build_order_features(df).select(*columns).collect()
            for df in (staging_df, masked_df)
        )
    )


def test_orders_are_scored_without_history(spark):
    staging_df = make_staging_df(
        spark,
        {"order_id": 1, "order_date": "7/1/2024 0:00", "shipping_mode": "Never seen"},
    )
    assert orders.predict_late_risk(staging_df).collect() == [
        (1, 0, pytest.approx(0.5))
    ]
    assert [
        row.advised_mode for row in recommend_shipping_modes(staging_df).collect()
    ] == ["Never Seen"]


def test_lapse_model_predicts_customer_churn(spark, data):
    data_dir, has_signal = data
    rows = queries.customer_lapse_model(spark, data_dir).collect()
    expected_sql = """SELECT customer_id, bool_and(NOT later OR year(ordered_at) > 2024)::INTEGER FROM lines
                  WHERE customer_id IS NOT NULL GROUP BY 1 HAVING NOT bool_and(later)"""
    assert_same_rows(
        [row[:2] for row in rows], query_staged_lines(data_dir, expected_sql)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    if has_signal:
        assert (
            area_under_roc([row.lapsed for row in rows], [row.risk for row in rows])
            >= 0.70
        )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (customers.lapse_risks, "lapsed"),
        (category_forecast, "actual_units"),
        (recommend_products, ""),
    ],
)
def test_holdout_rows_do_not_affect_predictions(spark, sample_dir, model, outcome):
    staging_df = open_star(spark, sample_dir).staging
    assert_same_rows(
        *(
            model(df).drop(outcome).collect()
            for df in (staging_df, filter_before_cutoff(staging_df))
        )
    )


def test_clusters_have_low_inertia(spark, data):
    data_dir, has_signal = data
    rows = queries.customer_clusters(spark, data_dir).collect()
    expected_sql = """SELECT customer_id, max(max(ordered_at::DATE)) OVER () - max(ordered_at::DATE),
                         count(DISTINCT order_id), greatest(sum(exact_sales), 0)::DOUBLE
                  FROM lines WHERE customer_id IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        [row[:4] for row in rows], query_staged_lines(data_dir, expected_sql)
    )

    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))
    if has_signal:
        points = np.log1p([row[1:4] for row in rows])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(labels)), labels].sum()
            <= 0.35 * (points**2).sum()
        )


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    expected = queries.customer_clusters(spark, sample_dir).collect()
    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        assert_same_rows(
            queries.customer_clusters(spark, sample_dir).collect(), expected
        )


def test_identical_customers_share_a_cluster(spark):
    lines = [
        {
            "customer_id": key,
            "order_id": key,
            "order_date": "1/1/2024 0:00",
            "sales": 0.7,
        }
        for key in range(9)
    ]
    assert (
        len(
            {
                row.cluster
                for row in customers.cluster_customers(
                    make_staging_df(spark, *lines)
                ).collect()
            }
        )
        == 1
    )


def test_forecast_outperforms_flat_baseline(spark, data):
    data_dir, has_signal = data
    rows = queries.category_demand_forecast(spark, data_dir).collect()
    expected_sql = """SELECT category_id, make_date(2024, target, 1),
                         coalesce(sum(order_item_quantity) FILTER (month(ordered_at) = target AND this_year), 0),
                         coalesce(sum(order_item_quantity) FILTER (NOT later AND this_year), 0) / 6
                  FROM (SELECT *, year(ordered_at) = 2024 AS this_year, unnest(range(7, 13)) AS target FROM lines)
                  WHERE category_id IS NOT NULL AND order_item_quantity > 0
                  GROUP BY 1, 2 HAVING NOT bool_and(later)"""
    assert_same_rows(
        [row[:4] for row in rows], query_staged_lines(data_dir, expected_sql)
    )
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert (forecast >= 0).all()
    if has_signal:
        assert abs(forecast - actual).sum() <= 0.8 * abs(baseline - actual).sum()


def test_forecast_captures_seasonality_and_growth(spark):
    lines = [
        {
            "category_id": 1,
            "order_date": f"{month}/9/{year} 0:00",
            "order_item_quantity": base_units * month,
        }
        for year, base_units in ((2022, 100), (2023, 110))
        for month in range(1, 13)
    ]
    forecast = sorted(
        category_forecast(make_staging_df(spark, *lines), date(2024, 1, 1)).collect()
    )
    assert [row.forecast_units for row in forecast] == pytest.approx(
        [121 * month for month in range(1, 7)]
    )


def test_forecast_is_sensitive_to_old_sales_only_at_high_volume(spark, large_dir):
    def compute_error_ratio(*extra_lines):
        staging_df = open_star(spark, large_dir).staging.unionByName(
            make_staging_df(spark, *extra_lines)
        )
        actual, baseline, forecast = np.array(
            [row[2:] for row in category_forecast(staging_df).collect()]
        ).T
        return abs(forecast - actual).sum() / abs(baseline - actual).sum()

    def make_sale(month, year, units):
        return {
            "category_id": 1,
            "order_date": f"{month}/15/{year} 0:00",
            "order_item_quantity": units,
        }

    clean_ratio = compute_error_ratio()
    for outliers in (
        [make_sale(11, 2021, 1)],
        [make_sale(month, 2021, 1) for month in range(1, 13)],
        [make_sale(7, 1021, 1)],
    ):
        assert compute_error_ratio(*outliers) == pytest.approx(clean_ratio, abs=0.02)
    assert (
        compute_error_ratio(*(make_sale(month, 2019, 9_000) for month in range(1, 13)))
        > clean_ratio + 0.1
    )


def test_recommendation_hit_rate_exceeds_best_seller_baseline(spark, data):
    data_dir, has_signal = data
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    purchases_sql = "SELECT customer_id, product_card_id, later FROM lines WHERE customer_id + product_card_id IS NOT NULL"
    for customer, product, is_holdout in query_staged_lines(data_dir, purchases_sql):
        (holdout if is_holdout else history)[customer].add(product)
    for customer, rank, product in queries.product_recommendations(
        spark, data_dir
    ).collect():
        recommendations[customer][product] = rank
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for customer, purchased in history.items():
        best_sellers = set(
            islice(
                (product for product in popular_products if product not in purchased),
                10,
            )
        )
        assert sorted(recommendations[customer].values()) == list(
            range(1, len(best_sellers) + 1)
        )
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommendations[customer]
        )
        hits += bool(holdout[customer] & recommendations[customer].keys())
        baseline_hits += bool(holdout[customer] & best_sellers)
    assert recommendations.keys() == history.keys()
    if has_signal:
        assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(8)
    purchases = dict(
        enumerate(
            set(rng.integers(0, 60, size).tolist()) for size in [900, 130, *[6] * 40]
        )
    )
    base_line = {"order_date": "1/1/2024 0:00"}
    lines = [
        {
            "customer_id": customer,
            "product_card_id": product,
            "department_id": product % 4 or None,
            **base_line,
        }
        for customer, products in purchases.items()
        for product in products
    ]
    buyer_counts = Counter(line["product_card_id"] for line in lines)
    dept_counts = Counter(product % 4 for product in buyer_counts.elements())

    expected = []
    for customer, products in purchases.items():
        customer_dept_counts = Counter(product % 4 for product in products)
        affinity = {
            dept: PRIOR_PURCHASES + customer_dept_counts[dept] * (len(lines) / count)
            for dept, count in dept_counts.items()
        }
        ranked = sorted(
            (-buyer_counts[product] * affinity[product % 4], product)
            for product in buyer_counts.keys() - products
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(ranked[:10], 1)
        ]
    assert_same_rows(
        recommend_products(make_staging_df(spark, *lines)).collect(), expected
    )


def test_lateness_factors_include_only_causal_combination_and_subsets(spark):
    rng = np.random.default_rng(9)
    lines = []
    for order_id in range(4000):
        mode = str(rng.choice(["Air", "Sea"]))
        day = int(rng.integers(1, 8))
        is_late = rng.random() < (0.9 if (mode, day) == ("Sea", 5) else 0.2)
        payment = str(rng.choice(["CARD", "WIRE", ""]))
        features = {
            "shipping_mode": mode,
            "type": payment,
            "order_date": f"1/{day}/2024 0:00",
        }
        lines.append(
            {
                "order_id": order_id,
                "late_delivery_risk": int(is_late),
                "days_for_shipping_real": 1,
                **features,
            }
        )
    unshipped_lines = [
        line | {"order_id": -1 - line["order_id"], **UNSHIPPED} for line in lines
    ]
    factors = lateness.find_lateness_factors(
        make_staging_df(spark, *lines, *unshipped_lines)
    ).collect()
    factors_by_key = {
        (row.shipping_mode, row.weekday, row.payment): row for row in factors
    }
    assert factors_by_key.keys() == {
        ("Sea", "Fri", None),
        ("Sea", None, None),
        (None, "Fri", None),
    }
    assert factors_by_key["Sea", "Fri", None].late_rate == pytest.approx(0.9, abs=0.05)


@pytest.mark.parametrize("is_planted", [True, False])
def test_lateness_factors_detect_four_way_interaction_and_ignore_noise(
    spark, is_planted
):
    rng, lines = np.random.default_rng(3), []
    for order_id in range(6000):
        mode, payment, month, day = (
            int(value) for value in rng.integers(1, [3, 3, 3, 8])
        )
        is_late = rng.random() < (
            0.95 if is_planted and mode == payment == month == day == 1 else 0.2
        )
        features = {
            "shipping_mode": f"M{mode}",
            "type": f"P{payment}",
            "order_date": f"{month}/{day}/2024 0:00",
        }
        lines.append(
            {
                "order_id": order_id,
                "late_delivery_risk": int(is_late),
                "days_for_shipping_real": 1,
                **features,
            }
        )
    factors = lateness.find_lateness_factors(make_staging_df(spark, *lines)).collect()
    interactions = [
        (row.shipping_mode, row.payment, row.month, row.weekday)
        for row in factors
        if row.traits >= 4
    ]
    assert (interactions, bool(factors)) == (
        ([("M1", "P1", "Jan", "Mon")], True) if is_planted else ([], False)
    )


def test_rare_on_time_mode_is_retained_and_recommended_when_cost_effective(spark):
    def make_line(order_id, mode, day, actual_days=None, country="A"):
        timing = {
            "days_for_shipment_scheduled": 3,
            "days_for_shipping_real": actual_days,
            "order_date": f"{day}/2024 0:00",
        }
        return {
            "order_id": order_id,
            "shipping_mode": mode,
            "order_country": country,
            "sales": 5000.0,
            **timing,
        }

    history = [
        make_line(order_id, "Bad", "1/1", 9 if order_id % 10 else 3)
        for order_id in range(10_000)
    ]
    history += [
        make_line(order_id, "Good", "1/1", 3) for order_id in range(10_000, 10_090)
    ] + [make_line(-1, "Lucky", "1/1", 3)]
    upcoming = [
        make_line(20_001, "Good", "7/1"),
        make_line(20_002, "Bad", "7/1"),
        make_line(20_003, "Bad", "7/1", country="B"),
    ]
    staging_df = make_staging_df(spark, *history, *upcoming)
    recommendations = sorted(recommend_shipping_modes(staging_df).collect())
    assert [row.advised_mode for row in recommendations] == ["Good", "Good", "Bad"]
    assert (
        recommendations[0].advised_late_risk < 0.2
        and recommendations[0].expected_gain == 0
    )

    rates = [
        ("A", "Bad", 5.0),
        ("A", "Good", 50.0),
        ("B", "Bad", 5.0),
        ("B", "Good", 50.0),
        ("B", "Good", 9.0),
    ]
    rates_df = table(spark, "freight_rates", [(0, *rate, 0.0, 20.0) for rate in rates])
    assert [
        row.advised_mode
        for row in sorted(
            recommend_shipping_modes(staging_df, costs=rates_df).collect()
        )
    ] == ["Bad", "Bad", "Good"]


def test_only_high_value_orders_are_expedited_and_none_downgraded_past_schedule(spark):
    def make_line(order_id, mode, day, actual_days=None, sales=None):
        timing = {
            "days_for_shipment_scheduled": {"Fast": 1, "Slow": 5}.get(mode),
            "days_for_shipping_real": actual_days,
        }
        return {
            "order_id": order_id,
            "shipping_mode": mode,
            "order_date": f"{day}/2024 0:00",
            "sales": sales,
            **timing,
        }

    history = [
        make_line(order_id, "Slow", "1/1", 4 + order_id % 4) for order_id in range(200)
    ]
    history += [
        make_line(order_id, "Fast", "1/1", 1 + order_id % 2)
        for order_id in range(200, 400)
    ]
    upcoming = [
        make_line(1001, "Slow", "7/1", sales=5000.0),
        make_line(1002, "Slow", "7/1", sales=5.0),
        make_line(1003, None, "7/1"),
    ]
    upcoming.append(make_line(1004, "Fast", "7/1", sales=5.0))
    recommendations = sorted(
        recommend_shipping_modes(make_staging_df(spark, *history, *upcoming)).collect()
    )
    assert [row.advised_mode for row in recommendations] == [
        "Fast",
        "Slow",
        "Slow",
        "Fast",
    ]
    assert recommendations[0].current_late_risk == pytest.approx(0.5, abs=0.1)
    assert recommendations[0].expected_gain > 0 == recommendations[1].expected_gain


def test_shipping_recommendations_use_predictive_and_calibrated_risks(spark, large_dir):
    recommendations = {
        row.order_id: row
        for row in queries.shipping_mode_advice(spark, large_dir).collect()
    }
    outcomes_sql = """SELECT order_id, max(days_for_shipping_real) > max(days_for_shipment_scheduled) FROM lines
                  WHERE order_id IS NOT NULL GROUP BY 1 HAVING bool_and(later)"""
    late_by_order = dict(query_staged_lines(large_dir, outcomes_sql))
    assert recommendations.keys() == late_by_order.keys()
    eval_rows = [
        row
        for row in recommendations.values()
        if late_by_order[row.order_id] is not None and row.current_late_risk is not None
    ]
    labels = [late_by_order[row.order_id] for row in eval_rows]
    risks = [row.current_late_risk for row in eval_rows]
    assert area_under_roc(labels, risks) >= 0.70
    assert np.mean(risks) == pytest.approx(np.mean(labels), abs=0.05)
    assert all(row.expected_gain >= 0 for row in eval_rows)
