"""Tests for the standard data quality checks and audits."""

from collections import Counter, defaultdict

import pytest

from starhaul.quality import integrity, staging
from starhaul.quality.feed import compute_feed_health
from starhaul.sources.tables import open_star
from tests.builders import change, facts, feed, make_staging_df, make_star
from tests.compare import assert_same_rows


def test_line_consistency_tolerates_up_to_one_cent(spark):
    base_line = {"order_item_product_price": 0.1, "order_item_quantity": 3}
    lines = [base_line | {"sales": sales} for sales in (0.31, 0.3101, None)]
    assert ("sales", 2, 1) in staging.check_line_consistency(
        make_staging_df(spark, *lines)
    ).collect()


def test_spot_check_samples_source_rows_deterministically(spark, messy_dir):
    staging_df = open_star(spark, messy_dir).staging
    source_counts = defaultdict(Counter)
    samples_by_region = defaultdict(list)
    for row in staging_df.collect():
        source_counts[row.market, row.order_region][
            row.order_item_id, row.order_date, row.shipping_date
        ] += 1
    samples = staging.sample_raw_dates(staging_df).collect()
    for row in samples:
        samples_by_region[row.market, row.order_region].append(row)

    assert samples_by_region.keys() == source_counts.keys()
    for region, rows in samples_by_region.items():
        group_size = source_counts[region].total()
        assert sorted(row.sample_no for row in rows) == list(
            range(1, min(group_size, 5) + 1)
        )
        assert {row.group_rows for row in rows} == {group_size}
        assert Counter(row[4:] for row in rows) <= source_counts[region]
    assert_same_rows(
        staging.sample_raw_dates(staging_df.repartition(5)).collect(), samples
    )


def test_reload_impact_matches_regions_by_natural_key(spark):
    def make_customer(customer_id, city):
        return {"customer_id": customer_id, "city": city}

    star = make_star(
        spark,
        stored_regions=[
            {"region_id": key, "market": "m", "region": name}
            for key, name in enumerate("aab")
        ],
        stored_customers=[
            make_customer(1, "Ayr"),
            make_customer(1, "Ayr"),
            make_customer(2, "Ayr"),
            make_customer(3, "Ayr"),
        ],
        stored_facts=[
            {"region_id": key, "customer_id": key} for key in (0, 1, 1, 2, 3, 9)
        ],
        staged_lines=[
            {
                "market": "m",
                "order_region": "a",
                "customer_id": 1,
                "customer_city": "Ayr",
            },
            {
                "market": "m",
                "order_region": "new",
                "customer_id": 2,
                "customer_city": "Rye",
            },
        ],
    )
    impact = {
        row[:2]: row[2:] for row in integrity.compute_reload_impact(star).collect()
    }
    assert impact == {
        ("region_id", "renumbered"): (1, 3),
        ("region_id", "removed"): (1, 1),
        ("region_id", "added"): (1, 0),
        ("customer_id", "unchanged"): (1, 2),
        ("customer_id", "changed"): (1, 1),
        ("customer_id", "removed"): (1, 1),
        ("shipping_id", "added"): (1, 0),
    }


def test_label_variant_is_reported_with_most_frequent_spelling(spark):
    markets = ["São Tomé"] * 3 + ["SAO-TOME "] * 2 + ["Sao Paulo", "", " ", None]
    variants_df = staging.find_label_variants(
        make_staging_df(spark, *({"market": market} for market in markets))
    )
    assert variants_df.collect() == [("market", "SAO-TOME ", "São Tomé", 2)]


def test_change_is_stale_only_if_newer_change_arrived_on_earlier_day(spark):
    next_day = change(0, "U", 0, 1440)["arrived_at"]
    day1_changes = [change(1, "U", 1, 60), change(1, "U", 1, 60), change(2, "I", 2, 0)]
    day2_changes = [
        change(3, "I", 1, 40, arrived_at=next_day),
        change(4, "U", 2, 1240, arrived_at=next_day),
    ]
    daily_metrics = sorted(
        compute_feed_health(feed(spark, *day1_changes, *day2_changes)).collect()
    )
    assert [row[1:] for row in daily_metrics] == [(2, 1, 0, 0, 0), (2, 0, 1, 800, 1400)]
