"""Tests for incrementally merging CDC batches into warehouse tables."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from starhaul.plans import incremental, queries
from starhaul.sources.tables import open_star
from starhaul.sources.warehouse import Draft
from tests.builders import FEED_START, change, feed, make_staging_df, write_data_folder
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def monthly(spark, warehouse):
    rows = [
        {"order_item_id": month, "order_date": f"{month}/15/2024 0:00", "sales": 1.0}
        for month in (1, 2, 3)
    ]
    incremental.load_monthly_facts(
        make_staging_df(spark, *rows, {"order_item_id": 4, "sales": 1.0}), warehouse
    )
    return warehouse


def collect_stored_lines(warehouse):
    facts_df = warehouse.read(incremental.MONTHLY_FACTS)
    return sorted(facts_df.select("order_item_id", "order_month", "sales").collect())


def test_only_affected_month_partitions_are_rewritten(spark, monthly):
    before = set(monthly.current().folders(incremental.MONTHLY_FACTS))
    changes_df = feed(
        spark,
        change(1, "U", 1, 0, order_date="2/1/2024 0:00", sales=9.0),
        change(2, "D", 4, 0),
    )
    incremental.apply_fact_batch(changes_df, monthly, "first")

    after = set(monthly.current().folders(incremental.MONTHLY_FACTS))
    assert [Path(partition).name for partition in before & after] == [
        "order_month=2024-03-01"
    ]
    assert collect_stored_lines(monthly) == [
        (1, date(2024, 2, 1), 9),
        (2, date(2024, 2, 1), 1),
        (3, date(2024, 3, 1), 1),
    ]


def test_stale_changes_in_later_batch_rewrite_no_partitions(spark, monthly):
    incremental.apply_fact_batch(
        feed(spark, change(1, "D", 1, 10), change(2, "U", 2, 10)), monthly, "first"
    )
    partitions = monthly.current().folders(incremental.MONTHLY_FACTS)
    rows = collect_stored_lines(monthly)
    incremental.apply_fact_batch(
        feed(spark, change(3, "U", 1, 5), change(4, "D", 2, 5)), monthly, "second"
    )
    assert (
        monthly.current().folders(incremental.MONTHLY_FACTS),
        collect_stored_lines(monthly),
    ) == (partitions, rows)


def test_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, monthly, monkeypatch
):
    batch_df = feed(spark, change(1, "I", 9, 0, sales=5.0))
    before = collect_stored_lines(monthly)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "publish", lambda draft: 1 / 0)
        incremental.apply_fact_batch(batch_df, monthly, "first")
    assert collect_stored_lines(monthly) == before

    assert incremental.apply_fact_batch(batch_df, monthly, "first")
    assert not incremental.apply_fact_batch(batch_df, monthly, "first")
    assert collect_stored_lines(monthly) == [*before, (9, None, 5)]


def test_full_reload_resets_batch_history(spark, monthly):
    batch_df = feed(spark, change(1, "I", 9, 0, sales=5.0))
    incremental.apply_fact_batch(batch_df, monthly, "first")
    incremental.load_monthly_facts(make_staging_df(spark), monthly)
    assert incremental.apply_fact_batch(batch_df, monthly, "first")
    assert collect_stored_lines(monthly) == [(9, None, 5)]


def test_batching_does_not_affect_fact_table(spark, messy_dir):
    facts_df = queries.fact_incremental_refresh(spark, messy_dir, batches=4)
    assert_matches_sql(facts_df, "fact_incremental_refresh", messy_dir)


def test_batches_with_same_size_and_last_change_are_both_applied(spark, tmp_path):
    next_day = {"arrived_at": FEED_START + timedelta(days=1)}
    rows = [
        change(1, "I", 1, 0),
        change(5, "I", 5, 0),
        change(2, "I", 2, 0, **next_day),
        change(5, "I", 5, 0, **next_day),
    ]
    facts_df = queries.fact_incremental_refresh(
        spark, write_data_folder(tmp_path, line_changes=rows)
    )
    assert sorted(row.order_item_id for row in facts_df.collect()) == [1, 2, 5]


def test_batches_with_colliding_short_hash_sums_are_each_applied_once(
    spark, tmp_path, warehouse
):
    rows = [
        change(key, "I", key, minute)
        for key, minute in ((4, 0), (281, 0), (362, 1440), (706, 1440))
    ]
    data_dir = write_data_folder(tmp_path, line_changes=rows)
    versions = set()
    for _ in range(2):
        facts_df = queries.fact_incremental_refresh(
            spark, data_dir, warehouse.folder.root
        )
        assert sorted(row.order_item_id for row in facts_df.collect()) == [
            4,
            281,
            362,
            706,
        ]
        versions.add(warehouse.current().number)
    assert len(versions) == 1


def test_columns_missing_from_feed_are_null_in_upserted_rows(spark, warehouse):
    warehouse.replace(
        "staging",
        make_staging_df(spark, {"order_item_id": 1}).withColumn("file_id", lit(7)),
    )
    merged_df = incremental.merge_into_staging(
        feed(spark, change(1, "I", 2, 0)), warehouse
    )
    assert sorted(merged_df.select("order_item_id", "file_id").collect()) == [
        (1, 7),
        (2, None),
    ]


def test_failed_merge_leaves_staging_unchanged(spark, warehouse):
    staging_df = make_staging_df(spark, {"order_item_id": 1}, {"order_item_id": 2})
    warehouse.replace("staging", staging_df)
    failing_df = (
        feed(spark, change(1, "U", 1, 0))
        .repartition(2)
        .withColumn("market", raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        incremental.merge_into_staging(failing_df, warehouse)
    assert_same_rows(warehouse.read("staging").collect(), staging_df.collect())


def test_single_change_rewrites_one_small_partition_of_large_table(
    spark, large_dir, warehouse
):
    staging_df = open_star(spark, large_dir).staging.select("order_item_id", "sales")
    incremental.store_mergeable_staging(staging_df, warehouse)
    before = set(warehouse.current().folders("staging"))
    max_id = staging_df.agg(F.max("order_item_id")).first()[0]
    merged_df = incremental.merge_into_staging(
        feed(spark, change(1, "I", max_id + 1, 0, sales=2.0)), warehouse
    )

    (rewritten_partition,) = set(warehouse.current().folders("staging")) - before
    assert spark.read.parquet(rewritten_partition).count() < staging_df.count() / 20
    assert (merged_df.columns, merged_df.count()) == (
        staging_df.columns,
        staging_df.count() + 1,
    )
    assert merged_df.exceptAll(staging_df).collect() == [(max_id + 1, 2)]


def test_merge_splits_oversized_range_partitions_and_drops_empty_ones(spark, warehouse):
    def merge_and_collect_ids(op, ids, minute):
        changes_df = feed(
            spark, *(change(line_id, op, line_id, minute, sales=1.0) for line_id in ids)
        )
        return sorted(
            row.order_item_id or 0
            for row in incremental.merge_into_staging(changes_df, warehouse).collect()
        )

    warehouse.replace(
        "staging", make_staging_df(spark, {}).select("order_item_id", "sales")
    )
    sparse_ids = [n**5 for n in range(-2_000, 2_200) if n]
    assert merge_and_collect_ids("I", sparse_ids, 0) == sorted([0, *sparse_ids])
    assert len(warehouse.current().folders("staging")) == 5
    assert merge_and_collect_ids("D", sparse_ids[:-1], 1) == [0, sparse_ids[-1]]
    assert len(warehouse.current().folders("staging")) == 2
    assert merge_and_collect_ids("U", [sparse_ids[0], sparse_ids[-1]], 2) == [
        sparse_ids[0],
        0,
        sparse_ids[-1],
    ]


def test_stale_change_is_ignored_until_staging_is_reloaded(spark, warehouse):
    staging_df = make_staging_df(spark, {"order_item_id": 1})
    stale_df = feed(spark, change(2, "U", 1, 0, sales=1.0))
    warehouse.replace("staging", staging_df)
    incremental.merge_into_staging(
        feed(spark, change(1, "U", 1, 5, sales=2.0)), warehouse
    )
    assert incremental.merge_into_staging(stale_df, warehouse).first().sales == 2
    warehouse.replace("staging", staging_df)
    assert incremental.merge_into_staging(stale_df, warehouse).first().sales == 1


def test_merge_preserves_zip_codes_stored_as_strings(spark, warehouse):
    staging_df = make_staging_df(
        spark, *({"order_item_id": line_id} for line_id in (1, 2, 2**24))
    )
    incremental.store_mergeable_staging(
        staging_df.withColumn("order_zipcode", lit("00725-1234")), warehouse
    )
    merged_df = incremental.merge_into_staging(
        feed(spark, change(1, "U", 1, 0, order_zipcode=9)), warehouse
    )
    assert sorted(row.order_zipcode for row in merged_df.collect()) == [
        "00725-1234",
        "00725-1234",
        "9",
    ]


def test_merge_is_idempotent(spark, messy_dir, warehouse):
    for _ in range(2):
        merged_df = queries.staging_merge_changes(
            spark, messy_dir, warehouse.folder.root
        )
    assert_matches_sql(merged_df, "staging_merge_changes", messy_dir)
