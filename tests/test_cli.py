"""End-to-end CLI tests, from CSV ingestion to reports."""

import csv

import pytest

from starhaul.catalog import QUERIES
from starhaul.cli import main
from tests.builders import HEADER, change, make_extract_line, feed

SAMPLE_LINE = {
    "order_item_id": 1,
    "order_id": 1,
    "customer_id": 2,
    "market": "Inland",
    "order_region": "Hills",
    "order_date": "1/5/2024 9:30",
    "sales": 1234.5,
}


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "extract").mkdir()
    (tmp_path / "extract" / "orders.csv").write_text(
        f"{HEADER}\n{make_extract_line(**SAMPLE_LINE)}\n"
    )
    return str(tmp_path / "extract")


@pytest.fixture
def target(warehouse):
    return warehouse.folder.root


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_profile_prints_columns_and_dates(source, capsys):
    assert main(["profile", source]) == 0
    stdout = capsys.readouterr().out
    assert "Shipping Mode" in stdout and "2024-01-05" in stdout


def test_report_commands_run_after_refresh(spark, source, target, tmp_path, capsys):
    assert main(["refresh", source, target, "--run-id", "monday"]) == 0
    assert main(["dashboard", target]) == 0
    assert "Total Revenue" in capsys.readouterr().out
    assert main(["views", target, "--schema", "from_command_line"]) == 0
    assert spark.table("from_command_line.region_performance").first().region == "Hills"
    assert (
        main(
            [
                "run",
                "kpi_totals",
                target,
                "--output",
                str(tmp_path / "out"),
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert spark.read.json(str(tmp_path / "out")).first().sales_text == "$1,234.50"


def test_merge_and_stream_commands_update_tables(
    spark, source, target, warehouse, tmp_path, capsys
):
    changes_dir = str(tmp_path / "changes")
    feed(spark, change(1, "U", 1, 0, sales=7.0)).write.parquet(changes_dir)
    assert main(["load", source, target]) == 0
    assert main(["merge", target, changes_dir]) == 0
    assert main(["superseded", target]) == 0
    assert capsys.readouterr().out.count("/staging/write=") == 1
    assert main(["stream", target, "lines", changes_dir]) == 0
    assert main(["stream", target, "staging", source]) == 0
    sales = [
        warehouse.read(table).first().sales
        for table in ("staging", "line_versions", "live_staging")
    ]
    assert sales == [7, 7, 1234.5]


@pytest.mark.parametrize("name", ["sales", "regions", "sessions"])
def test_live_table_is_readable_only_after_stream_runs(
    spark, target, tmp_path, capsys, name
):
    landing_dir = str(tmp_path / "landing")
    feed(spark, change(1, "I", 1, 0) | SAMPLE_LINE).write.parquet(landing_dir)
    assert main(["live", target, name]) == 1
    assert main(["stream", target, name, landing_dir]) == 0
    assert main(["live", target, name]) == 0
    assert "1234.5" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [["check", "database"], ["run", "kpi_totals", "data", "--cutoff", "2024-01-01"]],
)
def test_invalid_arguments_fail_and_log_error(spark, command, caplog):
    assert main(command) == 1
    assert "ERROR" in caplog.text
