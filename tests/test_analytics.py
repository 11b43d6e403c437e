"""Tests for views, the dashboard and boundary conditions in reports."""

from datetime import date, timedelta

import pytest

from starhaul.analytics import customers, dashboard, products, sales, shipping, views
from tests.builders import facts, make_df, make_star
from tests.compare import assert_same_rows

MONDAY = date(2023, 12, 18)


def day(offset):
    return MONDAY + timedelta(days=offset)


def make_calendar_df(spark, *offsets):
    return make_df(spark, "full_date date", [(day(offset),) for offset in offsets])


def test_publish_views_replaces_existing_view(spark):
    for amount in (1.0, 2.0):
        views.publish_views(make_star(spark, stored_facts=[{"sales": amount}]))
        assert spark.sql("SELECT total_sales FROM sales_summary").collect() == [
            (amount,)
        ]


def test_reorder_point_includes_lead_time_demand_and_safety_stock(spark):
    # Product 1 sells 4, 0, 4, 0 units (mean 2, stddev 2). Product 2 first sells on the last day.
    sales = [(1, 0, 4), (1, 2, 3), (1, 2, 1), (2, 3, 5)]
    rows = [
        {"product_id": key, "order_date": day(offset), "quantity": qty, "sales": 1.0}
        for key, offset, qty in sales
    ]
    first, second = sorted(
        products.reorder_points(
            facts(spark, *rows), lead_days=9, service_level=0.975
        ).collect()
    )
    assert first == (1, 4, 2, 2, pytest.approx(1.96 * 3 * 2, abs=0.01), 30)
    assert second == (2, 1, 5, 0, 0, 45)


def test_top_regions_ranks_null_revenue_first_and_breaks_ties_by_name(spark):
    regions = [
        ("b", "x", 5.0),
        (None, "x", 5.001),
        ("a", "y", 4.999),
        ("z", "z", None),
        ("a", "a", 1.0),
    ]
    top_df = dashboard.top_regions_by_revenue(
        make_df(spark, "market string, region string, revenue double", regions), 3
    )
    assert [row[:2] for row in top_df.collect()] == [(1, "z"), (2, "a"), (3, "b")]


def test_z_score_of_exactly_three_is_not_an_anomaly(spark):
    # Daily order counts alternate between 1 and 3 (mean 2, stddev 1).
    counts_by_region = {
        region: [1, 3] * 14 + [last_count] for region, last_count in ((1, 5), (2, 6))
    }
    rows = [
        {"region_id": region, "order_date": day(offset), "order_id": order_id}
        for region, daily_counts in counts_by_region.items()
        for offset, count in enumerate(daily_counts)
        for order_id in range(count)
    ]
    anomalies_df = sales.volume_anomalies(
        facts(spark, *rows), make_calendar_df(spark, 0, 28)
    )
    assert anomalies_df.collect() == [(2, day(28), 6, 2, 1, 4)]


def test_day_with_zero_orders_can_be_an_anomaly(spark):
    rows = [
        {"region_id": 1, "order_date": day(offset), "order_id": order_id}
        for offset in range(28)
        for order_id in range(9 + 2 * (offset % 2))
    ]
    anomalies_df = sales.volume_anomalies(
        facts(spark, *rows), make_calendar_df(spark, 0, 28)
    )
    assert anomalies_df.collect() == [(1, day(28), 0, 10, 1, -10)]


def test_customer_is_active_for_exact_window_length(spark):
    rows = [{"customer_id": 1, "order_date": day(offset)} for offset in (0, 0, 30, 61)]
    counts_df = customers.active_customers(
        facts(spark, *rows),
        make_calendar_df(spark, -1, 0, 29, 30, 59, 60, 61, 91),
        (30,),
    )
    assert [row.active_30d for row in sorted(counts_df.collect())] == [
        0,
        1,
        1,
        1,
        1,
        0,
        1,
        0,
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    rows = [
        {
            "customer_id": key,
            "order_date": MONDAY,
            "sales": 1.0 if key < 8 else float(key),
        }
        for key in range(10)
    ]
    scores = sorted(customers.rfm_scores(facts(spark, *rows)).collect())
    assert [(row.r_score, row.m_score) for row in scores] == [(1, 1)] * 8 + [(1, 5)] * 2


def test_abc_thresholds_are_exclusive_and_xyz_thresholds_are_inclusive(spark):
    monthly_sales = [
        (1, 1, 1, 40.0),
        (1, 2, 3, 40.0),
        (2, 1, 1, 7.5),
        (2, 4, 1, 7.5),
        (3, 1, 1, 2.5),
        (3, 5, 1, 2.5),
    ]
    rows = [
        {
            "product_id": product_id,
            "order_date": date(2024, month, 1),
            "quantity": qty,
            "sales": amount,
        }
        for product_id, month, qty, amount in monthly_sales
    ]
    classes_df = products.classify_abc_xyz(facts(spark, *rows)).select(
        "product_id", "abc", "xyz"
    )
    assert_same_rows(
        classes_df.collect(), [(1, "A", "X"), (2, "B", "Y"), (3, "C", "Z")]
    )


def test_disruption_spans_year_boundary_but_not_empty_week(spark):
    rows = [
        {"region_id": 1, "order_date": day(7 * week + 6), "late_delivery_risk": risk}
        for week in (0, 1, 2, 4)
        for risk in (1, 1, 1, None)
    ]
    assert shipping.detect_disruptions(facts(spark, *rows)).collect() == [
        (1, MONDAY, date(2024, 1, 1), 3, 12, 9)
    ]
