"""Tests that the generic operators match their naive equivalents while avoiding task skew."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from starhaul.operators.changes import apply_changes, arrival_period
from starhaul.operators.components import label_components, build_shared_value_edges
from starhaul.operators.cooccurrence import find_frequent_pairs
from starhaul.operators.joins import lookup, exclude_ids
from starhaul.operators.running import running
from starhaul.operators.skew import split_hot_keys
from starhaul.operators.survivors import deduplicate_by_frequency, deduplicate_by_min
from starhaul.session import checkpoint, estimated_bytes, overridden, work_table
from tests.builders import change, feed, make_df, make_staging_df
from tests.compare import assert_same_rows, get_physical_plan


def make_skewed_df(spark, num_rows=3000):
    """Build a DataFrame where a third of the rows are identical and a tenth of the rest have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, num_rows, 1, 64).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark)
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(7, "hot"), (7, "again"), (2, "cold"), (None, "null"), (-1, "idle")],
    )
    assert_same_rows(
        lookup(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark)
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS label")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup(df, lookup_df, "key")) < 1 / 5


def test_lookup_broadcasts_small_table(spark):
    joined_df = lookup(
        make_skewed_df(spark), make_df(spark, "key bigint", [(7,)]), "key", "left_semi"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "_salt" not in get_physical_plan(joined_df)


def test_lookup_uses_actual_table_size_when_estimate_is_inaccurate(spark):
    filtered_df = spark.range(200_000).selectExpr("id AS key").filter("key % 50000 = 7")
    compressed_df = work_table(
        spark.range(3000).selectExpr("id AS key", "repeat('x', 1000) AS label")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert estimated_bytes(compressed_df) < 200_000 < estimated_bytes(filtered_df)
        assert "_salt" not in get_physical_plan(
            lookup(make_skewed_df(spark), filtered_df, "key")
        )
        assert "_salt" in get_physical_plan(
            lookup(make_skewed_df(spark), compressed_df, "key")
        )


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_exclude_ids_matches_anti_join(spark, as_if_large):
    df = make_skewed_df(spark).selectExpr("value", "(key - 1000) * 9000 AS key")
    ids_df = make_df(
        spark,
        "key bigint",
        [(-993 * 9000,), (-993 * 9000,), (0,), (18000,), (5,), (None,)],
    )
    expected_df = df.join(ids_df, "key", "left_anti").select("value", "key")
    assert_same_rows(exclude_ids(df, ids_df).collect(), expected_df.collect())


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_matches_window_functions(spark, as_if_large, by):
    df = spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 3 = 0 THEN NULL ELSE id % 50 END AS key",
        "nullif(id % 4, 0) AS value",
    )
    window = Window.partitionBy(*by).orderBy(-col("id"))
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(window)),
        row_number().over(window),
        lag("value").over(window),
        lead("value").over(window),
    )
    output_specs = {
        "totals": {"sum": "value"},
        "previous": {"lag": "value"},
        "following": {"lead": "value"},
    }
    actual_df = running(df, [-col("id")], by=by, position="n", **output_specs)
    assert_same_rows(
        actual_df.select(*df.columns, "sum", "n", "lag", "lead").collect(),
        expected_df.collect(),
    )


def test_running_range_partitions_only_hot_groups(spark, as_if_large, monkeypatch):
    range_partitioned_counts = []

    def checkpoint_spy(df):
        if "rangepartitioning" in get_physical_plan(df):
            range_partitioned_counts.append(df.count())
        return checkpoint(df)

    monkeypatch.setattr("starhaul.operators.running.checkpoint", checkpoint_spy)
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    numbered_df = checkpoint(running(df, ["id"], by=["key"], position="n"))
    assert 1000 <= sum(range_partitioned_counts) < 1100
    assert largest_partition_share(numbered_df.filter("key = 0")) < 2 / 3


def test_split_hot_keys_preserves_rows_and_yields_disjoint_keys(spark):
    df = make_skewed_df(spark)
    regular_rows, hot_rows = (
        split_df.collect() for split_df in split_hot_keys(df, ["key"])
    )
    assert_same_rows(regular_rows + hot_rows, df.collect())
    hot_keys = {row.key for row in hot_rows}
    assert {7, None} <= hot_keys and len(hot_keys) < 50
    assert hot_keys.isdisjoint(row.key for row in regular_rows)


@pytest.mark.parametrize("count", [0, 3000])
def test_split_hot_keys_skips_hot_side_scan_without_skew(spark, count):
    regular_df, hot_df = split_hot_keys(spark.range(count), ["id"])
    assert regular_df.count() == count
    assert "<empty>" in get_physical_plan(hot_df)


def test_deduplication_keeps_whole_rows(spark):
    df = make_df(
        spark,
        "key int, a string, b int",
        [
            (1, "z", 1),
            (1, "z", 1),
            (1, "a", 9),
            (1, None, 0),
            (None, None, None),
            (None, "x", None),
        ],
    )
    assert_same_rows(
        deduplicate_by_min(df, ["key"]).collect(), [(1, "a", 9), (None, "x", None)]
    )
    assert_same_rows(
        deduplicate_by_frequency(df, ["key"]).collect(),
        [(1, "z", 1), (None, "x", None)],
    )


def test_deduplication_orders_by_preference_then_values_with_nulls_last(spark):
    df = make_df(
        spark,
        "a string, key int, b int",
        [
            ("a", 1, None),
            ("b", 1, 1),
            (None, 1, 2),
            ("z", 1, 2),
            ("z", 1, 2),
            (None, None, None),
        ],
    )
    actual_df = deduplicate_by_min(df, ["key"], prefer=-col("b"))
    assert actual_df.dtypes == [("key", "int"), ("a", "string"), ("b", "int")]
    assert_same_rows(actual_df.collect(), [(1, "z", 2), (None, None, None)])
    assert deduplicate_by_min(df.limit(0), ["key"]).collect() == []


def test_deduplication_shuffles_one_copy_of_value_columns(spark):
    plan = get_physical_plan(deduplicate_by_min(make_skewed_df(spark), ["key"]))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == ["2"]


def test_apply_changes_uses_latest_change_per_line(spark):
    staging_df = make_staging_df(
        spark,
        *(
            {"order_item_id": line_id, "sales": 1.0}
            for line_id in (1, 1, 2, 3, 4, 4, None)
        ),
    )
    changes_df = feed(
        spark,
        change(1, "U", 1, 5, sales=10.0),
        change(2, "U", 1, 5, sales=None),
        change(3, "U", 1, 4, sales=12.0),
        change(4, "D", 2, 1),
        change(5, "D", 3, 1),
        change(6, "U", 3, 2, sales=30.0),
        change(6, "U", 3, 2, sales=30.0),
        change(7, "U", 8, 1, sales=80.0),
        change(8, "D", 9, 1),
    )
    expected = [(1, None), (3, 30.0), (4, 1.0), (4, 1.0), (8, 80.0), (None, 1.0)]
    applied_once_df = apply_changes(staging_df, changes_df)
    for merged_df in (applied_once_df, apply_changes(applied_once_df, changes_df)):
        assert_same_rows(merged_df.select("order_item_id", "sales").collect(), expected)


def test_arrival_periods_cover_feed_in_order(spark):
    changes_df = feed(spark, *(change(i, "U", 1, i / 600) for i in range(9)))
    assert [
        row[0] for row in changes_df.select(arrival_period(changes_df, 3)).collect()
    ] == [0, 0, 0, 1, 1, 1, 2, 2, 2]


def compute_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_connected_components_of_long_chain_hub_and_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-150, 150), 300)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(700, 900))]
    edges += [tuple(rng.sample(range(200, 600), 2)) for _ in range(220)]
    nodes = range(-150, 1000)
    components_df = label_components(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        "node",
        make_df(
            spark,
            "high bigint, low bigint",
            [(max(edge), min(edge)) for edge in edges * 2],
        ),
    )
    assert_same_rows(components_df.collect(), compute_expected_components(nodes, edges))


def test_shared_value_edge_count_is_linear_in_nodes(spark):
    node_values_df = spark.range(1000).selectExpr("id", "'same' AS value")
    assert build_shared_value_edges(node_values_df, "id", ["value"]).count() == 999


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_tiled_pair_counts_match_brute_force(spark, min_baskets):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(60), size) for size in [60, 55, 40, 30, 9, 8, *[1, 2, 3] * 20]
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = make_df(spark, "basket bigint, item bigint", rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(items_df, min_baskets, tile_items=8).collect(), expected
    )


def test_two_large_baskets_do_not_cause_pair_explosion(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    items_df = large_baskets_df.union(
        make_df(spark, "basket bigint, item bigint", [(5, 10), (5, 20), (5, -1)])
    )
    assert find_frequent_pairs(items_df, 3).collect() == [(10, 20, 3)]
