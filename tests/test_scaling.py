"""Tests that query plans scale to a cluster: pruned scans, minimal shuffles and recovery from executor loss."""

import re

import pytest

from starhaul.catalog import QUERIES
from starhaul.operators.joins import lookup
from starhaul.operators.running import running
from starhaul.sources.tables import open_star
from starhaul.star.facts import build_order_facts, compute_order_totals
from tests.builders import make_staging_df
from tests.compare import assert_same_rows, get_physical_plan


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [
        {field.partition(":")[0] for field in schema.split(",")} for schema in schemas
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sales_summary", {"order_id", "order_date", "quantity", "sales", "profit"}),
        ("monthly_growth", {"market", "order_date", "sales"}),
        ("approx_heavy_keys", {"customer_id", "product_card_id", "order_id"}),
    ],
)
def test_report_scans_table_once_with_column_pruning(spark, sample_dir, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, sample_dir)) == [columns]


def test_filters_are_pushed_down(spark, sample_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)",
        get_physical_plan(QUERIES["revenue_bridge"](spark, sample_dir)),
    )
    assert (
        "IsNotNull(product_id)" in pushed_filters
        and "GreaterThan(quantity,0)" in pushed_filters
    )


def test_date_is_parsed_once_per_row(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["monthly_growth"](spark, sample_dir)).count("RLIKE")
        == 1
    )


def test_facts_are_built_without_shuffling_lines(spark, sample_dir):
    star = open_star(spark, sample_dir)
    assert "hashpartitioning" not in get_physical_plan(
        build_order_facts(star.staging, star.shipping, star.regions)
    )


def test_regular_orders_are_shuffled_by_order_id_only(spark):
    staging_df = make_staging_df(
        spark, *({"order_id": i // 2, "product_card_id": i} for i in range(1000))
    )
    plan = get_physical_plan(compute_order_totals(staging_df))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]
    assert shuffle_keys == [["order_id"], ["order_id"]]
    assert "Broadcast" not in plan


def test_hot_order_is_shuffled_by_order_and_product(spark):
    staging_df = make_staging_df(
        spark,
        *({"order_id": i if i % 3 else 0, "product_card_id": i} for i in range(900))
    )
    totals_df = compute_order_totals(staging_df)
    assert re.search(
        r"hashpartitioning\(order_id#\w+, product_card_id", get_physical_plan(totals_df)
    )
    assert [order.products for order in totals_df.filter("order_id = 0").collect()] == [
        300
    ]


def test_sample_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        QUERIES["staging_spot_check"](spark, sample_dir)
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, as_if_large):
    df = spark.range(0, 3000, 1, 5).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    numbered_df = running(df, ["id"], by=["key"], position="position")
    joined_df = lookup(
        numbered_df, spark.range(2000).selectExpr("id AS key", "-id AS label"), "key"
    )
    expected = joined_df.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(joined_df.collect(), expected)
