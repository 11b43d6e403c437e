"""Registry of live tables, each with its streaming source, maintenance job and reader."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhaul.schema import TABLE_SCHEMAS
from starhaul.sources.extracts import watch_extracts
from starhaul.sources.warehouse import Warehouse
from starhaul.streaming import changes, lines, overdue, sessions
from starhaul.streaming.runtime import StreamingJob, watch_parquet

_watch_lines = partial(watch_parquet, schema=TABLE_SCHEMAS["staged_lines"])
_watch_changes = partial(watch_parquet, schema=TABLE_SCHEMAS["line_changes"])


@dataclass(frozen=True)
class LiveTable:
    """A table that a streaming job updates incrementally from files in a landing folder."""

    watch: Callable[[SparkSession, str], DataFrame]
    job: StreamingJob
    read: Callable[[Warehouse], DataFrame]


def _table_reader(name: str) -> Callable[[Warehouse], DataFrame]:
    return partial(Warehouse.read, name=name)


LIVE_TABLES = {
    "staging": LiveTable(
        watch_extracts, lines.append_staging, _table_reader(lines.LIVE_STAGING)
    ),
    "facts": LiveTable(
        _watch_lines, lines.append_facts, _table_reader(lines.LIVE_FACTS)
    ),
    "sales": LiveTable(
        _watch_lines,
        lines.maintain_sales_summary,
        _table_reader(lines.LIVE_SALES_SUMMARY),
    ),
    "lines": LiveTable(_watch_changes, changes.maintain_lines, changes.current_lines),
    "regions": LiveTable(
        _watch_changes, changes.maintain_regions, changes.region_totals
    ),
    "quality": LiveTable(
        _watch_changes, changes.monitor_quality, _table_reader(changes.HOURLY_QUALITY)
    ),
    "overdue": LiveTable(
        _watch_changes, overdue.watch_deadlines, overdue.overdue_lines
    ),
    "sessions": LiveTable(
        _watch_changes, sessions.maintain_sessions, sessions.customer_sessions
    ),
}
