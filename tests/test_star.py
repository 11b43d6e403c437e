"""Tests for building the star schema and maintaining dimensions across incremental loads."""

from datetime import datetime
from pathlib import Path

import pytest
from starhaul.sources.tables import Star, open_star
from starhaul.star import evolving, queries
from starhaul.star.dimensions import DIMENSIONS
from starhaul.star.facts import build_order_facts_by_lookup, compute_order_totals
from tests.builders import make_staging_df, make_star
from tests.compare import assert_same_rows


def test_dimensions_do_not_depend_on_partitioning(spark, messy_dir, as_if_large):
    staging_df = open_star(spark, messy_dir).staging
    for build_dimension in DIMENSIONS.values():
        assert_same_rows(
            build_dimension(staging_df.repartition(7)).collect(),
            build_dimension(staging_df).collect(),
        )


def test_dimension_lookups_null_unknown_products_and_fan_out_on_duplicate_keys(spark):
    star = make_star(
        spark,
        stored_customers=[{"customer_id": 1}] * 2,
        stored_products=[{"product_id": 5}] * 3,
    )
    staging_df = make_staging_df(
        spark,
        {"customer_id": 1, "product_card_id": 5},
        {"customer_id": 2, "product_card_id": 6},
    )
    facts_df = build_order_facts_by_lookup(staging_df, star).select(
        "customer_id", "product_id"
    )
    assert_same_rows(facts_df.collect(), [(1, 5)] * 6 + [(2, None)])


@pytest.mark.parametrize("other_orders", [0, 500], ids=["hot", "ordinary"])
def test_order_totals_count_all_lines_and_distinct_non_null_products(
    spark, other_orders
):
    # Synthetic test data, including the invalid and empty dates.
    line = {
        "order_id": 1,
        "customer_id": 9,
        "product_card_id": 5,
        "order_item_quantity": 2,
        "sales": 0.1,
    }
    line |= {"order_date": "10/1/2024 0:00", "shipping_date": "10/2/2024 0:00"}
    lines = [
        line,
        line,
        line
        | {
            "product_card_id": 6,
            "customer_id": 8,
            "order_date": "9/1/2024 0:00",
            "late_delivery_risk": 1,
        },
        line
        | {
            "product_card_id": None,
            "order_date": "2/30/2024 0:00",
            "shipping_date": "9/2/2024 0:00",
        },
        {"order_id": 1, "order_item_discount": 0.5, "order_profit_per_order": -1.25},
        {"order_id": 2, "order_date": ""},
        line | {"order_id": None},
        *({"order_id": order_id} for order_id in range(3, 3 + other_orders)),
    ]
    empty_totals = [
        (order_id, None, 1, 0, *[None] * 6, False)
        for order_id in range(2, 3 + other_orders)
    ]
    assert_same_rows(
        compute_order_totals(make_staging_df(spark, *lines).repartition(3)).collect(),
        [
            (
                1,
                8,
                5,
                2,
                8,
                0.4,
                0.5,
                -1.25,
                datetime(2024, 9, 1),
                datetime(2024, 10, 2),
                True,
            ),
            *empty_totals,
        ],
    )


def test_customer_upsert_is_idempotent(spark, messy_dir, warehouse):
    queries.dim_customer_upsert(spark, messy_dir, warehouse.folder.root)
    stored_df = Star(warehouse).customers
    rerun_df = evolving.upsert_customers(stored_df, open_star(spark, messy_dir).staging)
    assert {row.action for row in rerun_df.collect()} <= {"unchanged", "kept"}
    assert_same_rows(rerun_df.drop("action").collect(), stored_df.collect())


def test_customer_history_adds_version_on_return_to_previous_city(spark):
    moves = [(1, "Here"), (2, "Here"), (3, "There"), (3, None), (4, "Here"), (5, None)]
    lines = [
        {"customer_id": 1, "order_date": f"1/{day}/2024 0:00", "customer_city": city}
        for day, city in moves
    ]
    history_df = evolving.build_customer_history(make_staging_df(spark, *lines)).select(
        "version", "city", "valid_to", "is_current"
    )
    assert sorted(history_df.collect()) == [
        (1, "Here", datetime(2024, 1, 3), False),
        (2, "There", datetime(2024, 1, 4), False),
        (3, "Here", datetime(2024, 1, 5), False),
        (4, None, None, True),
    ]


def test_customer_history_handles_skewed_keys_and_invalid_lines(spark, as_if_large):
    def make_line(customer_id, hour, city):
        return {
            "customer_id": customer_id,
            "order_date": f"1/1/2024 {hour}:00",
            "customer_city": city,
        }

    def at_hour(hour):
        return datetime(2024, 1, 1, hour)

    # Synthetic test data, including the invalid hour and the missing IDs, dates and cities.
    cities = ["Here"] * 7 + [None] * 7 + ["Here"] * 10
    hot_lines = [make_line(0, hour, city) for hour, city in enumerate(cities)]
    regular_lines = [
        make_line(1, 0, None),
        make_line(1, 1, None),
        make_line(1, 2, ""),
        make_line(1, 2, None),
        make_line(1, 2, "Here"),
    ]
    singleton_lines = [
        make_line(customer_id, 0, "Here") for customer_id in range(2, 100)
    ]
    invalid_lines = [
        make_line(None, 0, "Here"),
        make_line(1, 24, "Never"),
        {"customer_id": 100},
        {},
    ]
    history_df = evolving.build_customer_history(
        make_staging_df(
            spark, *(hot_lines + regular_lines + singleton_lines + invalid_lines) * 2
        )
    )
    assert_same_rows(
        history_df.select(
            "customer_id", "version", "city", "valid_from", "valid_to", "is_current"
        ).collect(),
        [
            (0, 1, "Here", at_hour(0), at_hour(7), False),
            (0, 2, None, at_hour(7), at_hour(14), False),
            (0, 3, "Here", at_hour(14), None, True),
            (1, 1, None, at_hour(0), at_hour(2), False),
            (1, 2, "", at_hour(2), None, True),
            *(
                (customer_id, 1, "Here", at_hour(0), None, True)
                for customer_id in range(2, 100)
            ),
        ],
    )


def test_surrogate_key_extension_preserves_ids_and_is_idempotent(
    spark, messy_dir, warehouse
):
    original_star = open_star(spark, messy_dir)
    queries.surrogate_keys_extend(spark, messy_dir, warehouse.folder.root)
    first_run_star = Star(warehouse.current())
    members = queries.surrogate_keys_extend(
        spark, messy_dir, warehouse.folder.root
    ).collect()
    second_run_star = Star(warehouse.current())

    assert all(member.member_id == member.stored_id for member in members)
    for dimension in ("regions", "shipping"):
        extended_rows = getattr(first_run_star, dimension).collect()
        assert {
            row
            for row in getattr(original_star, dimension).collect()
            if row[0] is not None
        } < set(extended_rows)
        assert_same_rows(getattr(second_run_star, dimension).collect(), extended_rows)


def test_export_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, messy_dir, warehouse
):
    for _ in range(2):
        exported_rows = queries.star_flat_export(
            spark, messy_dir, warehouse.folder.root
        ).collect()
    assert len(exported_rows) == open_star(spark, messy_dir).facts.count()
    partitions = {
        f"order_month={row.order_month or '__HIVE_DEFAULT_PARTITION__'}"
        for row in exported_rows
    }
    assert sorted(
        Path(folder).name for folder in warehouse.current().folders("star_flat")
    ) == sorted(partitions)


def test_product_history_adds_version_per_price_change_including_reverts(spark):
    prices = {1: 5.0, 2: 5.0, 3: 6.0, 4: None, 5: 5.0}
    base_line = {"product_card_id": 7, "product_category_id": 1}
    lines = [
        base_line | {"order_date": f"1/{day}/2024 0:00", "product_price": price}
        for day, price in prices.items()
    ]
    jan_1, jan_3, jan_5 = (datetime(2024, 1, day) for day in (1, 3, 5))
    assert sorted(
        evolving.build_product_history(make_staging_df(spark, *lines)).collect()
    ) == [
        (7, 1, 5, 1, jan_1, jan_3, False),
        (7, 2, 6, 1, jan_3, jan_5, False),
        (7, 3, 5, 1, jan_5, None, True),
    ]
