"""Tests for the warehouse's versioned Parquet tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from starhaul.session import overridden
from starhaul.sources.tables import open_star, store_table
from starhaul.sources.warehouse import MissingTable, Partitions, Warehouse
from tests.builders import make_df, make_staging_df
from tests.compare import assert_same_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTable, match="nowhere"):
        warehouse.read("nowhere")


def test_readers_keep_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    previous_release = warehouse.current()
    warehouse.replace("numbers", warehouse.read("numbers").selectExpr("id + 5 AS id"))
    assert ids(previous_release.read("numbers")) == [0, 1]
    assert ids(warehouse.read("numbers")) == [5, 6]


def test_draft_is_published_atomically(spark, warehouse):
    draft = warehouse.draft()
    draft.replace("first", spark.range(1))
    draft.replace("second", draft.read("first"))
    draft.mark("progress", 3)
    assert not warehouse.current().has("first")
    draft.publish()
    release = warehouse.current()
    assert (
        release.has("first")
        and release.has("second")
        and release.marks == {"progress": 3}
    )


def test_failed_write_leaves_table_readable(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(
            "numbers",
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('disk on fire'), id) AS id"
            ),
        )
    assert ids(warehouse.read("numbers")) == [0, 1, 2]


def test_concurrent_drafts_on_different_tables_do_not_lose_updates(spark, warehouse):
    drafts = {name: warehouse.draft() for name in ("left", "right")}
    for name, draft in drafts.items():
        draft.replace(name, spark.range(1))
        draft.mark(name, True)
    for draft in drafts.values():
        draft.publish()
    release = warehouse.current()
    assert (
        release.has("left")
        and release.has("right")
        and set(release.marks) == {"left", "right"}
    )


def test_current_returns_latest_release(warehouse):
    for release_number in range(1, 19):
        warehouse.draft().publish()
        assert warehouse.current().number == release_number


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    schema = "month date, id int"
    warehouse.replace(
        "rows",
        make_df(spark, schema, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]),
        partition_by="month",
    )
    original_paths = set(warehouse.current().folders("rows"))

    affected_partitions = Partitions.of(
        make_df(spark, "month date", [(FEBRUARY,), (MARCH,), (None,)]), "month"
    )
    draft = warehouse.draft()
    assert ids(draft.read("rows", affected_partitions)) == [2, 3]
    draft.replace_partitions(
        "rows", make_df(spark, schema, [(MARCH, 2), (None, 4)]), affected_partitions
    )
    draft.publish()

    assert_same_rows(
        warehouse.read("rows").collect(), [(JANUARY, 1), (MARCH, 2), (None, 4)]
    )
    assert [
        Path(path).name
        for path in original_paths & set(warehouse.current().folders("rows"))
    ] == ["month=2024-01-01"]


def test_underscore_prefix_hides_only_partition_columns(spark, warehouse):
    warehouse.replace(
        "rows",
        spark.range(1).selectExpr("id AS _c0", "id AS _part"),
        partition_by="_part",
    )
    assert warehouse.read("rows").columns == ["_c0"]


def test_empty_table_retains_partition_metadata(spark, warehouse):
    draft = warehouse.draft()
    empty_df = spark.range(0).selectExpr("id", "id AS part")
    draft.replace("parted", empty_df, partition_by="part")
    draft.split(empty_df, lit("plain"), {"plain": ["id"]})
    assert draft.is_partitioned_by("parted", "part") and not draft.is_partitioned_by(
        "plain", "part"
    )


def test_partitioned_write_avoids_small_files(spark, warehouse):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2000"}):
        warehouse.replace(
            "rows",
            spark.range(0, 400, 1, 20).selectExpr("id", "id % 4 AS part"),
            partition_by="part",
        )
    assert len(warehouse.read("rows").inputFiles()) == 4


def test_split_routes_each_row_to_one_table(spark, warehouse):
    draft = warehouse.draft()
    df = spark.range(5).withColumn("note", lit("x"))
    columns_by_table = {"even": ["id"], "odd": ["note", "id"], "unused": ["id"]}
    draft.split(df, expr("if(id % 2 = 0, 'even', 'odd')"), columns_by_table)
    assert {name: ids(draft.read(name)) for name in columns_by_table} == {
        "even": [0, 2, 4],
        "odd": [1, 3],
        "unused": [],
    }
    assert {
        name: draft.read(name).columns for name in columns_by_table
    } == columns_by_table


def test_appends_are_compacted_without_losing_or_duplicating_rows(spark, warehouse):
    draft, max_folder_count = warehouse.draft(), 0
    for batch in range(30):
        draft.append("numbers", spark.range(batch * 500, (batch + 1) * 500, 1, 1))
        max_folder_count = max(max_folder_count, len(draft.folders("numbers")))
    assert max_folder_count <= 8
    assert sorted(row.id for row in draft.read("numbers").collect()) == list(
        range(15_000)
    )


def test_superseded_writes_are_listed_but_not_deleted(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    (original_path,) = warehouse.current().folders("numbers")
    assert warehouse.superseded() == []
    warehouse.replace("numbers", spark.range(2))
    assert warehouse.superseded() == [original_path]
    assert Path(original_path).exists()


def test_warehouse_path_supports_spaces_and_equals_signs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "my data" / "env=prod"))
    warehouse.replace(
        "rows", spark.range(2).selectExpr("id", "id AS part"), partition_by="part"
    )
    assert_same_rows(warehouse.read("rows").collect(), [(0, 0), (1, 1)])


def test_open_star_accepts_warehouse_path(spark, warehouse, caplog):
    caplog.set_level("INFO", "starhaul")
    store_table(warehouse, "staging", make_staging_df(spark, {}, {}))
    assert "staging: 2 rows, 53 columns" in caplog.text
    assert open_star(spark, warehouse.folder.root).staging.count() == 2
