"""Command-line interface with one subcommand per pipeline step, for scheduled or manual runs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starhaul.analytics.dashboard import dashboard_metrics
from starhaul.analytics.views import publish_catalog_views, publish_views
from starhaul.catalog import QUERIES
from starhaul.ingest.deliveries import parse_deliveries
from starhaul.ingest.profiles import (
    DATE_COLUMNS,
    preview_dates,
    profile_dates,
    profile_schema,
)
from starhaul.ingest.staging import rename_headers, to_staging
from starhaul.plans.incremental import merge_into_staging
from starhaul.plans.refresh import rebuild_database, refresh, refresh_database
from starhaul.quality.checks import (
    CHECKS,
    CheckFailed,
    QualityFindings,
    require_passed,
    run_checks,
)
from starhaul.schema import TABLE_SCHEMAS, WAREHOUSE_NAMES, StarNames
from starhaul.session import create_session
from starhaul.sources.database import Connection, Database
from starhaul.sources.extracts import read_any_csv, read_deliveries, read_extract
from starhaul.sources.tables import Star, open_star, store_table
from starhaul.sources.warehouse import MissingTable, Warehouse
from starhaul.star.build import store_dimension
from starhaul.star.dimensions import DIMENSIONS
from starhaul.star.facts import build_order_facts_by_lookup
from starhaul.streaming.live import LIVE_TABLES
from starhaul.streaming.runtime import process_available, start

log = logging.getLogger(__name__)

DATABASE = "database"
MAX_DISPLAY_ROWS = 100

_OUTPUT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}


class UsageError(ValueError):
    """Raised when the arguments or environment are invalid for the command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if the command or a strict quality check fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starhaul").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0
    try:
        arguments.handler(create_session(f"starhaul {arguments.command}"), arguments)
    except (
        AnalysisException,
        CheckFailed,
        MissingTable,
        QualityFindings,
        UsageError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _profile(spark: SparkSession, arguments: Namespace) -> None:
    """Show the columns, inferred types and date formats of CSV files."""
    raw_df = read_any_csv(spark, arguments.source, arguments.encoding)
    _show(profile_schema(raw_df))
    if set(DATE_COLUMNS) <= set(rename_headers(raw_df).columns):
        preview_dates(raw_df)
        _show(profile_dates(raw_df))


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite the staging table with data from CSV files."""
    store_table(
        _open_store(spark, arguments),
        arguments.names.staging,
        _read_source_as_staging(spark, arguments),
    )


def _build(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild one dimension or the fact table from the stored tables."""
    store = _open_store(spark, arguments)
    star = Star(store, arguments.names)
    if arguments.table in DIMENSIONS:
        store_dimension(store, star.staging, arguments.table, star.names)
    else:
        store_table(
            store, star.names.facts, build_order_facts_by_lookup(star.staging, star)
        )


def _rebuild(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the star schema from the stored staging table and run the quality checks."""
    store = _open_store(spark, arguments)
    if isinstance(store, Warehouse):
        _show(refresh(Star(store).staging, store, strict=arguments.strict))
    else:
        rebuild_database(store)
        _report_checks(run_checks(Star(store, store.names)), arguments.strict)


def _refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Reload the staging, dimension and fact tables from CSV files and run the quality checks."""
    store = _open_store(spark, arguments)
    staging = _read_source_as_staging(spark, arguments)
    if isinstance(store, Warehouse):
        _show(refresh(staging, store, run_id=arguments.run_id, strict=arguments.strict))
    elif arguments.run_id:
        raise UsageError(
            "Only the refresh of a warehouse folder can be resumed with --run-id"
        )
    else:
        refresh_database(staging, store)
        _report_checks(run_checks(Star(store, store.names)), arguments.strict)


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a Parquet change feed of inserts, updates and deletes into the staging table."""
    change_feed = spark.read.schema(TABLE_SCHEMAS["line_changes"]).parquet(
        arguments.changes
    )
    merge_into_staging(change_feed, Warehouse(spark, arguments.warehouse))


def _check(spark: SparkSession, arguments: Namespace) -> None:
    """Run the quality checks on the stored tables."""
    _report_checks(
        run_checks(_resolve_star(spark, arguments), arguments.only), arguments.strict
    )


def _views(spark: SparkSession, arguments: Namespace) -> None:
    """Create the four analytics views in the session's catalog. Later loads keep them up to date."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning("The session has no metastore, so these views will end with it")
    publish_catalog_views(Warehouse(spark, arguments.warehouse), arguments.schema)


def _dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Compute all dashboard metrics."""
    publish_views(_resolve_star(spark, arguments))
    _write_or_show(dashboard_metrics(spark), arguments)


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a job by name on a data directory or a warehouse."""
    query = QUERIES[arguments.name]
    options = {
        name: value
        for name in ("target", "cutoff")
        if (value := getattr(arguments, name))
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise UsageError(f"{arguments.name} takes no --{unsupported[0]}")
    _write_or_show(query(spark, arguments.data, **options), arguments)


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Stream files from a landing directory into a live table."""
    table = LIVE_TABLES[arguments.table]
    writer = table.job(
        table.watch(spark, arguments.landing), Warehouse(spark, arguments.warehouse)
    )
    if arguments.every:
        start(spark, writer.trigger(processingTime=arguments.every)).awaitTermination()
    else:
        process_available(spark, writer)


def _live(spark: SparkSession, arguments: Namespace) -> None:
    """Show or export the current rows of a live table."""
    _write_or_show(
        LIVE_TABLES[arguments.table].read(Warehouse(spark, arguments.warehouse)),
        arguments,
    )


def _superseded(spark: SparkSession, arguments: Namespace) -> None:
    """List the directories that the latest release no longer references, for a retention job."""
    for path in Warehouse(spark, arguments.warehouse).superseded():
        print(path)


def _open_store(spark: SparkSession, arguments: Namespace) -> Warehouse | Database:
    if arguments.target != DATABASE:
        if arguments.names != WAREHOUSE_NAMES:
            raise UsageError("Only the tables of a database can be given other --names")
        return Warehouse(spark, arguments.target)
    connection = Connection.from_environment()
    if connection is None:
        raise UsageError(
            "Name the database in STARHAUL_DB_URL, or in STARHAUL_DB_HOST and STARHAUL_DB_NAME"
        )
    return Database(spark, connection, arguments.names)


def _resolve_star(spark: SparkSession, arguments: Namespace) -> Star:
    store = _open_store(spark, arguments)
    return (
        Star(store, store.names)
        if isinstance(store, Database)
        else open_star(spark, arguments.target)
    )


def _table_names(text: str) -> StarNames:
    """Parse table name overrides such as ``staging=stg_lines,facts=f_sales``. Other tables keep their defaults."""
    return replace(WAREHOUSE_NAMES, **dict(pair.split("=") for pair in text.split(",")))


def _read_source_as_staging(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.drifting:
        return parse_deliveries(read_deliveries(spark, arguments.source)).drop(
            "file_id", "record_no"
        )
    return to_staging(read_extract(spark, arguments.source, arguments.encoding))


def _report_checks(report: DataFrame, strict: bool) -> None:
    _show(report)
    if strict:
        require_passed(report)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.save(
            arguments.output, arguments.format, **_OUTPUT_OPTIONS[arguments.format]
        )
    else:
        _show(df)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    source, extract, target, warehouse, strict, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("source", help="a headered CSV file, or a folder of them")
    source.add_argument(
        "--encoding", default="UTF-8", help="of the files; UTF-8 by default"
    )
    extract.add_argument(
        "--drifting",
        action="store_true",
        help="small files whose headers and encodings differ",
    )
    target.add_argument(
        "target",
        help=f"a warehouse folder, or '{DATABASE}' for the one in STARHAUL_DB_*",
    )
    target.add_argument(
        "--names",
        type=_table_names,
        default=WAREHOUSE_NAMES,
        help="of a database's tables: staging=stg,facts=f_sales",
    )
    warehouse.add_argument("warehouse", help="a warehouse folder")
    strict.add_argument(
        "--strict", action="store_true", help="fail if any check finds a fault"
    )
    output.add_argument(
        "--output",
        help="write all rows to this new folder instead of showing the first",
    )
    output.add_argument("--format", default="parquet", choices=_OUTPUT_OPTIONS)

    parser = argparse.ArgumentParser(
        prog="starhaul", description="An order warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = _docstring_summary(handler)
        command = commands.add_parser(
            handler.__name__.lstrip("_"),
            parents=parents,
            help=summary,
            description=summary,
        )
        command.set_defaults(handler=handler)
        return command

    add_command(_profile, source)
    add_command(_load, source, extract, target)
    add_command(_build, target).add_argument(
        "table", choices=[*DIMENSIONS, WAREHOUSE_NAMES.facts]
    )
    add_command(_rebuild, target, strict)
    add_command(_refresh, source, extract, target, strict).add_argument(
        "--run-id", help="give it again to resume"
    )
    add_command(_merge, warehouse).add_argument(
        "changes", help="a Parquet file or folder"
    )
    add_command(_check, target, strict).add_argument(
        "--only", nargs="+", choices=CHECKS, default=list(CHECKS)
    )
    add_command(_views, warehouse).add_argument("--schema", default="analytics")
    add_command(_dashboard, target, output)
    stream = add_command(_stream, warehouse)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "landing",
        help="CSV for staging, Parquet lines for facts and sales, else Parquet changes",
    )
    stream.add_argument(
        "--every",
        help="keep running, with this long between batches, such as '1 minute'",
    )
    add_command(_live, warehouse, output).add_argument("table", choices=LIVE_TABLES)
    run = add_command(_run, output)
    run.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those that 'list' shows"
    )
    run.add_argument("data", help="a data folder or a warehouse folder")
    run.add_argument("--target", help="where the job stores its tables or its model")
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first day that is predicted or retained",
    )
    add_command(_superseded, warehouse)
    commands.add_parser("list", help="List the jobs that 'run' knows.")
    return parser
