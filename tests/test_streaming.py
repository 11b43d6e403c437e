"""Tests for streaming jobs. Each query is stopped and restarted between input batches."""

import os
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starhaul.schema import TABLE_SCHEMAS
from starhaul.sources.extracts import watch_extracts
from starhaul.sources.warehouse import Draft
from starhaul.star import facts
from starhaul.streaming import changes, lines, overdue, sessions, waiting
from starhaul.streaming.runtime import process_available, watch_parquet
from tests.builders import (
    FEED_START,
    HEADER,
    change,
    make_extract_line,
    table,
    write_data_folder,
)
from tests.compare import assert_same_rows

MINUTES_PER_DAY = 24 * 60


def timestamp_at(minute):
    return FEED_START + timedelta(minutes=minute)


@pytest.fixture
def stream(spark, warehouse, tmp_path):
    """Provide a factory for functions that append rows to a landing directory and run a streaming job on it."""

    def make_batch_runner(job, schema_name="line_changes"):
        def run_batch(*rows):
            landing_dir = str(tmp_path / "landing")
            if rows:
                table(spark, schema_name, rows).write.parquet(landing_dir, "append")
            process_available(
                spark,
                job(
                    watch_parquet(spark, landing_dir, TABLE_SCHEMAS[schema_name]),
                    warehouse,
                ),
                state_partitions=2,
            )

        return run_batch

    return make_batch_runner


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch):
    """Provide a function that runs a step with a failure injected just before or after its batch is published."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if request.param == "after publishing":
            original_publish(draft)
        raise RuntimeError("power cut")

    def run_with_failure(step):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Draft, "publish", failing_publish)
            step()

    return run_with_failure


def test_loads_files_exactly_once_after_crash(spark, warehouse, tmp_path, crash):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(name, *order_ids):
        (landing_dir / name).write_text(
            "\n".join(
                [
                    HEADER,
                    *(make_extract_line(order_id=order_id) for order_id in order_ids),
                ]
            )
        )
        process_available(
            spark,
            lines.append_staging(watch_extracts(spark, str(landing_dir)), warehouse),
        )

    ingest_file("a b+c%20.csv", 1, 1)
    crash(partial(ingest_file, "second.csv", 2))
    ingest_file("third.csv", 3)
    process_available(
        spark, lines.append_staging(watch_extracts(spark, str(landing_dir)), warehouse)
    )
    staging_df = warehouse.read(lines.LIVE_STAGING).select("file_name", "order_id")
    assert sorted(staging_df.collect()) == [
        ("a b+c%20.csv", 1),
        ("a b+c%20.csv", 1),
        ("second.csv", 2),
        ("third.csv", 3),
    ]


def test_sales_summary_counts_distinct_orders_across_batches_and_crash(
    stream, warehouse, crash
):
    run_batch = stream(lines.maintain_sales_summary, "staged_lines")
    line = {"order_id": 1, "order_date": "1/5/2024 0:00", "sales": 0.1}
    run_batch(line, line | {"order_date": "6/5/2024 0:00"})
    assert warehouse.read(lines.LIVE_SALES_SUMMARY).count() == 2
    crash(partial(run_batch, line, line | {"order_id": 2}))
    run_batch()
    run_batch(line | {"order_id": 2}, {})
    assert_same_rows(
        warehouse.read(lines.LIVE_SALES_SUMMARY)
        .select("month", "total_sales", "total_orders")
        .collect(),
        [(date(2024, 1, 1), 0.4, 2), (date(2024, 6, 1), 0.1, 1), (None, None, 0)],
    )


def test_loads_file_with_old_modification_time(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, file_times in (("new.csv", None), ("old.csv", (10**9, 10**9))):
        (landing_dir / name).write_text(f"{HEADER}\n{make_extract_line()}")
        os.utime(landing_dir / name, file_times)
        process_available(
            spark,
            lines.append_staging(watch_extracts(spark, str(landing_dir)), warehouse),
        )
    assert warehouse.read(lines.LIVE_STAGING).count() == 2


def test_stream_with_new_checkpoint_fails_on_existing_tables(stream, warehouse):
    draft = warehouse.draft()
    draft.mark(
        f"_streams/{changes.LINE_VERSIONS}", {"query": "an earlier one", "batch": 500}
    )
    draft.publish()
    with pytest.raises(
        StreamingQueryException, match="checkpoint behind line_versions is gone"
    ):
        stream(changes.maintain_lines)(change(1, "I", 1, 0))


def test_only_newer_change_restores_deleted_line(stream, warehouse):
    run_batch = stream(changes.maintain_lines)
    run_batch(
        change(1, "D", 1, 10), change(2, "D", 2, 10), change(3, "U", 3, 10, sales=3.0)
    )
    run_batch(
        change(4, "I", 1, 5, sales=1.0),
        change(5, "U", 2, 10, sales=2.0),
        change(6, "I", 3, 5, sales=0.0),
    )
    assert sorted(
        changes.current_lines(warehouse).select("order_item_id", "sales").collect()
    ) == [(2, 2), (3, 3)]


def test_region_totals_retract_moved_and_deleted_lines(stream, warehouse, crash):
    def make_update(change_id, line_id, minute, region):
        return change(
            change_id,
            "U",
            line_id,
            minute,
            market="m",
            order_region=region,
            order_id=7,
            sales=10.0,
        )

    def collect_totals():
        return sorted(
            changes.region_totals(warehouse)
            .select("region", "lines", "orders", "revenue")
            .collect()
        )

    run_batch = stream(changes.maintain_regions)
    run_batch(make_update(1, 1, 0, "east"), make_update(2, 2, 0, "east"))
    assert collect_totals() == [("east", 2, 1, 20)]
    crash(
        partial(run_batch, make_update(3, 1, 5, "west"), make_update(2, 2, 0, "east"))
    )
    run_batch()
    assert collect_totals() == [("east", 1, 1, 10), ("west", 1, 1, 10)]
    run_batch(change(4, "D", 2, 9), make_update(5, 1, 1, "north"))
    assert collect_totals() == [("west", 1, 1, 10)]


def test_quality_monitor_deduplicates_and_counts_late_changes_by_event_hour(
    stream, warehouse
):
    run_batch = stream(changes.monitor_quality)
    first_change = change(
        1, "I", 1, 0, sales=-1.0, arrived_at=timestamp_at(MINUTES_PER_DAY)
    )
    run_batch(
        first_change,
        change(2, "U", 1, 30 * MINUTES_PER_DAY, order_date="1/1/2025 0:00"),
    )
    run_batch(
        first_change,
        change(3, "D", 1, 59, arrived_at=timestamp_at(31 * MINUTES_PER_DAY)),
    )
    hourly_metrics = sorted(warehouse.read(changes.HOURLY_QUALITY).collect())
    assert hourly_metrics == [
        (timestamp_at(0), 2, 1, 1, 0, 0, 1),
        (timestamp_at(30 * MINUTES_PER_DAY), 1, 0, 0, 0, 0, 0),
    ]


def test_overdue_lines_update_as_event_time_advances_and_late_changes_arrive(
    stream, warehouse
):
    def collect_overdue():
        return sorted(
            overdue.overdue_lines(warehouse)
            .select("order_item_id", "closed_at")
            .collect()
        )

    run_batch = stream(overdue.watch_deadlines)
    unrelated_line_id = 2**30
    inserts = [
        change(line_id, "I", line_id, 0, days_for_shipment_scheduled=1)
        for line_id in (1, 2, 3)
    ]
    run_batch(
        *inserts,
        change(4, "U", unrelated_line_id, 2 * MINUTES_PER_DAY),
        change(5, "D", 4, 60),
    )
    assert collect_overdue() == []
    run_batch(change(6, "U", unrelated_line_id, 2 * MINUTES_PER_DAY + 1))
    assert collect_overdue() == [(1, None), (2, None), (3, None)]
    run_batch(
        change(7, "U", 1, 2 * MINUTES_PER_DAY, delivery_status="Late"),
        change(8, "D", 2, 3 * MINUTES_PER_DAY),
        change(9, "D", 3, -1),
        change(10, "I", 4, 0, days_for_shipment_scheduled=0),
    )
    assert collect_overdue() == [(2, timestamp_at(3 * MINUTES_PER_DAY)), (3, None)]


def test_extreme_schedule_has_exact_deadline_or_null_if_out_of_range(stream, warehouse):
    scheduled_days = [2**31 - 1, -(2**31), None, -720_000, 720_000, -800_000]
    inserts = [
        change(line_id, "I", line_id, 0, days_for_shipment_scheduled=days)
        for line_id, days in enumerate(scheduled_days)
    ]
    stream(overdue.watch_deadlines)(*inserts)
    overdue_df = overdue.overdue_lines(warehouse).select("order_item_id", "due_at")
    assert sorted(overdue_df.collect()) == [
        (1, None),
        (3, timestamp_at(-719_999 * MINUTES_PER_DAY)),
        (5, None),
    ]


def test_late_insert_merges_two_sessions_without_rewriting_others(
    spark, stream, warehouse
):
    def make_insert(change_id, minute, order_id, customer_id=1):
        return change(
            change_id,
            "I",
            change_id,
            minute,
            customer_id=customer_id,
            order_id=order_id,
            sales=1.0,
        )

    def collect_sessions():
        return sorted(
            row[1:]
            for row in sessions.customer_sessions(warehouse)
            .filter("customer_id = 1")
            .collect()
        )

    run_batch = stream(sessions.maintain_sessions)
    other_inserts = [
        make_insert(customer_id, 5, 1, customer_id) for customer_id in range(100, 200)
    ]
    run_batch(
        make_insert(1, -20 * MINUTES_PER_DAY, 9),
        make_insert(2, -25, 7),
        make_insert(3, 35, 7),
        make_insert(4, 65.5, 8),
        *other_inserts,
    )
    assert len(collect_sessions()) == 4

    run_batch(make_insert(5, 5, None), make_insert(3, 35, 7))
    assert sorted(
        row.lines for row in read_last_write(spark, warehouse, sessions.SESSION_ORDERS)
    ) == [-1, -1, 1, 2]
    run_batch(change(6, "D", 5, 99))
    assert collect_sessions()[1:] == [
        (timestamp_at(-25), timestamp_at(35), 3, 1, 3),
        (timestamp_at(65.5), timestamp_at(65.5), 1, 1, 1),
    ]


def read_last_write(spark, warehouse, name):
    return spark.read.parquet(warehouse.current().folders(name)[-1]).collect()


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (changes.maintain_lines, ["line_versions"]),
        (changes.maintain_regions, ["region_line_versions", "region_orders"]),
        (overdue.watch_deadlines, ["line_milestones", "line_deadlines"]),
    ],
)
def test_single_change_batch_writes_one_row_per_table(
    spark, stream, warehouse, job, tables
):
    run_batch = stream(job)
    column_values = {
        "market": "m",
        "order_region": "r",
        "days_for_shipment_scheduled": 3,
    }
    run_batch(
        *(
            change(line_id, "I", line_id, 0, order_id=line_id, **column_values)
            for line_id in range(500)
        )
    )
    run_batch(change(500, "D", 7, 1))
    assert [len(read_last_write(spark, warehouse, name)) for name in tables] == [
        1
    ] * len(tables)


def test_pending_facts_resolve_to_earliest_dimension_arrival_regardless_of_batch_order(
    spark, warehouse, tmp_path, crash
):
    def run_batch(**rows_by_table):
        streams = []
        for table_name in ("staged_lines", "member_arrivals"):
            table(spark, table_name, rows_by_table.get(table_name, [])).write.parquet(
                str(tmp_path / table_name), "append"
            )
            streams.append(
                watch_parquet(
                    spark, str(tmp_path / table_name), TABLE_SCHEMAS[table_name]
                )
            )
        process_available(
            spark,
            waiting.resolve_facts(*streams, warehouse, str(tmp_path)),
            state_partitions=2,
        )
        return sorted(
            waiting.read_resolved_facts(warehouse)
            .select("region_id", "missing", "resolved_at")
            .collect()
        )

    def make_region_arrival(region_id, minute):
        return {
            "arrival_id": region_id,
            "arrived_at": timestamp_at(minute),
            "region_id": region_id,
            "market": "x",
            "region": "x",
        }

    shipping = {"shipping_mode": "x", "delivery_status": "x"}
    write_data_folder(
        tmp_path,
        stored_products=[{"product_id": 2}],
        stored_shipping=[{"shipping_id": 3, **shipping}],
    )
    line = {
        "customer_id": 1,
        "product_card_id": 2,
        "market": "x",
        "order_region": "x",
        **shipping,
    }
    customer_arrival = {
        "arrival_id": 1,
        "arrived_at": timestamp_at(5),
        "customer_id": 1,
    }
    assert (
        run_batch(staged_lines=[line, line], member_arrivals=[customer_arrival])
        == [(None, ["region"], None)] * 2
    )
    crash(partial(run_batch, member_arrivals=[make_region_arrival(8, 20)]))
    assert (
        run_batch(member_arrivals=[make_region_arrival(9, 1), customer_arrival])
        == [(9, [], timestamp_at(5))] * 2
    )
