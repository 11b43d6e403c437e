"""Tests for sketch error bounds on messy data and on data large enough to saturate the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from starhaul.analytics import sketches
from starhaul.sources.tables import open_star


def generate_facts(spark):
    return spark.range(0, 150_000, 1, 6).selectExpr(
        "id div 2 AS order_id",
        "if(id % 3 = 0, 7, pmod(hash(id), 90000)) + 0L AS customer_id",
        "bigint(log(1.3, 1 + pmod(hash(id, 1), 100000))) AS product_card_id",
        "pmod(hash(id, 2), 4) + 0L AS category_id",
        "date_add(DATE '2023-11-01', pmod(hash(id, 3), 120)) AS order_date",
        "element_at(array('a', 'a', 'b', NULL), int(id div 2 % 4) + 1) AS market",
        "pmod(hash(id, 4), 100000) / 100 - 50 AS sales",
    )


@pytest.fixture(params=["messy", "generated"])
def tables(request, spark, messy_dir):
    star = open_star(spark, messy_dir)
    return (
        (star.staging, star.facts)
        if request.param == "messy"
        else (generate_facts(spark),) * 2
    )


def test_rolled_up_sketches_are_within_five_percent(tables):
    _, facts_df = tables
    rows_by_period = defaultdict(list)
    for row in (
        facts_df.filter("order_date IS NOT NULL")
        .select("order_date", "order_id", "customer_id")
        .collect()
    ):
        month = row[0].replace(day=1)
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            rows_by_period[period].append(row)

    estimates = sketches.roll_up_sketches(sketches.monthly_sketches(facts_df)).collect()
    assert len(estimates) == len(rows_by_period)
    for estimate in estimates:
        rows = rows_by_period[estimate.grain, estimate.period]
        assert estimate.lines == len(rows)
        for approx_count, col_index in ((estimate.orders, 1), (estimate.customers, 2)):
            assert approx_count == pytest.approx(
                len({row[col_index] for row in rows} - {None}), rel=0.05, abs=2
            )


def test_monthly_sketch_size_is_bounded(spark):
    max_size_row = (
        sketches.monthly_sketches(generate_facts(spark))
        .agg(F.max(length("orders")))
        .first()
    )
    assert max_size_row[0] < 2 * 2**sketches.SKETCH_LG_K


def test_percentiles_are_observed_order_values_within_rank_tolerance(tables):
    staging_df, _ = tables
    order_cents_by_market = defaultdict(Counter)
    lines_df = staging_df.select("market", "order_id", "sales").dropna(
        subset=["order_id", "sales"]
    )
    for market, order_id, sales in lines_df.collect():
        order_cents_by_market[market][order_id] += round(sales * 100)

    estimates = sketches.order_value_percentiles(staging_df).collect()
    assert len(estimates) == 5 * len(order_cents_by_market)
    for market, percentile, count, value in estimates:
        values = sorted(order_cents_by_market[market].values())
        min_rank = bisect_left(values, round(value * 100)) + 1
        max_rank = bisect_right(values, round(value * 100))
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(tables):
    staging_df, _ = tables
    heavy_hitters = sketches.find_heavy_hitters(staging_df).collect()
    for column in ("customer_id", "product_card_id", "order_id"):
        counts = Counter(
            dict(staging_df.dropna(subset=column).groupBy(column).count().collect())
        )
        total = counts.total()
        reported = {
            row.key_id: row for row in heavy_hitters if row.column_name == column
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for key, row in reported.items():
            assert counts[key] >= 0.005 * total and row.total_lines == total
            assert abs(row.estimated_lines - counts[key]) <= 0.005 * total


def test_overlap_error_is_within_five_percent_of_union(tables):
    _, facts_df = tables
    audiences = defaultdict(set)
    for category, customer in (
        facts_df.select("category_id", "customer_id").dropna().collect()
    ):
        audiences[category].add(customer)

    estimates = sketches.audience_overlap(facts_df).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(audiences), 2)
    )
    for category_a, category_b, approx_union, approx_overlap in estimates:
        exact_union = len(audiences[category_a] | audiences[category_b])
        assert (
            0
            <= approx_overlap
            <= approx_union
            == pytest.approx(exact_union, rel=0.05, abs=2)
        )
        assert approx_overlap == pytest.approx(
            len(audiences[category_a] & audiences[category_b]),
            abs=max(2, 0.05 * exact_union),
        )
