"""Parquet tables with atomic commits and snapshot reads.

Overwriting a directory deletes the old table before the new one exists, and overwriting tables one at a time
exposes new dimension ids alongside old facts. Instead, every write goes to a new directory, and a small
numbered release manifest, written last, lists the current directories::

    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/_releases/<number>.json
    <root>/_runs/<run id>/<attempt>/<table>.json

This module never deletes data. :meth:`Warehouse.superseded` lists cleanup candidates for a retention job.
"""

import itertools
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from starhaul.session import new_work_folder, shuffle_partitions
from starhaul.sources.files import Folder

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_FILES_PER_PARTITION = 256

# Compact an appended directory with all later ones once their total size reaches this multiple of its size.
_MERGE_RATIO = 3

# Release metadata keys for catalog view definitions, and for old directories those views may still read.
_VIEWS = "_views"
_PINNED = "_pinned"


class MissingTable(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


@dataclass(frozen=True)
class Partitions:
    """Some partitions of a table: the partition column, and folder names such as ``month=2024-01-01``."""

    column: str
    names: frozenset[str]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Partitions":
        """Return the partitions present in ``df``. ``column`` must be a low-cardinality date or number."""
        value = coalesce(col(column).cast("string"), lit(_NULL_PARTITION))
        return cls(
            column,
            frozenset(
                f"{column}={row[0]}" for row in df.select(value).distinct().collect()
            ),
        )

    def holds(self, folder: str) -> bool:
        """Return whether ``folder`` is one of these partitions."""
        return folder.rpartition("/")[2] in self.names


@dataclass(frozen=True)
class _Table:
    schema: dict[str, Any]
    folders: list[str]
    partition_by: str | None


class Release:
    """A snapshot of the tables at one release, unaffected by later releases."""

    def __init__(self, spark: SparkSession, folder: Folder, number: int) -> None:
        self.spark = spark
        self.number = number
        self._folder = folder
        manifest = (
            folder.read_json(_release_file(number))
            if number
            else {"tables": {}, "marks": {}}
        )
        self._tables = {
            name: _Table(**table) for name, table in manifest["tables"].items()
        }
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self.marks: dict[str, Any] = manifest["marks"]

    def has(self, name: str) -> bool:
        """Return whether table ``name`` exists."""
        return name in self._tables

    def is_partitioned_by(self, name: str, column: str) -> bool:
        """Return whether table ``name`` exists and is partitioned by ``column``."""
        return self.has(name) and self._tables[name].partition_by == column

    def folders(self, name: str, partitions: Partitions | None = None) -> list[str]:
        """Return a table's data paths, for tools that read Parquet directly."""
        if not self.has(name):
            raise MissingTable(f"No table {name!r} in {self._folder.root}")
        return [
            self._folder.path(path)
            for path in self._tables[name].folders
            if not partitions or partitions.holds(path)
        ]

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table or selected partitions. Data directories are immutable, so file listings are cached."""
        paths = self.folders(name, partitions)
        table = self._tables[name]
        cache_key = (name, *paths)
        if not paths or cache_key not in self._opened:
            schema = StructType.fromJson(table.schema)
            reader = self.spark.read.schema(schema)
            if paths:
                reader.option(
                    "basePath", self._folder.path(table.folders[0].partition("/")[0])
                )
            self._opened[cache_key] = reader.parquet(*paths).selectExpr(
                *(f"`{column}`" for column in schema.names)
            )
        return self._opened[cache_key]

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist."""
        return self.read(name) if self.has(name) else template_df.limit(0)

    def version(self, name: str) -> tuple:
        """Return a version token that changes whenever the table's data changes."""
        return tuple(self.folders(name))


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until published.

    With a ``run_id``, each completed table is recorded so that a draft with the same id can resume the run.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, run_id: str | None = None
    ) -> None:
        super().__init__(spark, folder, _find_latest_release(folder))
        attempt_paths = (f"_runs/{run_id}/{attempt}" for attempt in itertools.count(1))
        self._run = (
            next(
                path for path in attempt_paths if not folder.exists(f"{path}/_rejected")
            )
            if run_id
            else None
        )
        self._new_marks: dict[str, Any] = {}
        self.written: set[str] = set()
        for file in folder.children(self._run) if self._run else ():
            name = file.removesuffix(".json")
            self._tables[name] = _Table(**folder.read_json(f"{self._run}/{file}"))
            self.written.add(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``, optionally partitioned by a column.

        A partition column whose name starts with an underscore is used only for layout and is not read back.
        """
        self._record(
            name,
            df.schema,
            self._write(name, _rebalance_for_write(df, partition_by), partition_by),
            partition_by,
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Partitions
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched."""
        retained_paths = [
            path for path in self._current_folders(name) if not partitions.holds(path)
        ]
        new_paths = self._write(
            name, _rebalance_for_write(df, partitions.column), partitions.column
        )
        self._record(name, df.schema, retained_paths + new_paths, partitions.column)

    def append(
        self,
        name: str,
        df: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` to an unpartitioned table as a new directory.

        Recent directories are compacted once they outgrow an earlier one, so directory count and write amplification
        are logarithmic in the number of batches. ``condense`` may filter or aggregate rows during compaction.
        """
        paths = self._current_folders(name) + self._write(name, df)
        sizes = [self._folder.size(path) for path in paths]
        start = next(
            (
                i
                for i in range(len(paths) - 2)
                if _MERGE_RATIO * sizes[i] <= sum(sizes[i + 1 :])
            ),
            None,
        )
        if start is not None:
            recent_df = self.spark.read.schema(df.schema).parquet(
                *map(self._folder.path, paths[start:])
            )
            paths[start:] = self._write(
                name, condense(recent_df) if condense else recent_df
            )
        self._record(name, df.schema, paths)

    def split(
        self,
        df: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table given by ``table_name``.

        ``columns_by_table`` maps each target table to the columns it exposes.
        """
        paths = self._write(
            "+".join(columns_by_table), df.withColumn("table", table_name), "table"
        )
        for name, columns in columns_by_table.items():
            table_paths = [path for path in paths if path.endswith(f"/table={name}")]
            self._record(
                name, StructType([df.schema[column] for column in columns]), table_paths
            )

    def mark(self, name: str, value: Any) -> None:
        """Record job progress as a small JSON metadata value, published atomically with the tables."""
        self.marks[name] = self._new_marks[name] = value

    def define_view(
        self, schema: str, name: str, query: str, tables: Mapping[str, str]
    ) -> None:
        """Define a permanent view in the session catalog that tracks the current tables from this release on.

        ``tables`` maps each ``{placeholder}`` in ``query`` to a table name.
        """
        view = {"schema": schema, "name": name, "query": query, "tables": dict(tables)}
        self.mark(_VIEWS, self.marks.get(_VIEWS, {}) | {f"{schema}.{name}": view})

    def publish(self) -> None:
        """Atomically commit all written tables and metadata, then refresh dependent views.

        Tables published concurrently by other jobs are preserved. A run with a ``run_id`` is published only once.
        """
        if self._run and self._folder.exists(f"{self._run}/_published"):
            return
        number, views_are_stale = self._add_release()
        if views_are_stale:
            refresh_draft = Draft(self.spark, self._folder)
            _refresh_views(refresh_draft)
            refresh_draft.mark(_PINNED, [])
            refresh_draft._add_release()
        if self._run:
            self._folder.create_json(f"{self._run}/_published", number)

    def reject(self) -> None:
        """Abort this attempt so that the next draft with the same run id starts from scratch."""
        if self._run:
            self._folder.create_json(f"{self._run}/_rejected", True)

    def _add_release(self) -> tuple[int, bool]:
        """Write the next release manifest. Directories read by views stay pinned until the views are refreshed."""
        while True:
            latest = Release(
                self.spark, self._folder, _find_latest_release(self._folder)
            )
            tables = latest._tables | {
                name: self._tables[name] for name in self.written
            }
            marks = latest.marks | self._new_marks
            views = marks.get(_VIEWS, {}).values()
            changed_view_tables = self.written & {
                name for view in views for name in view["tables"].values()
            }
            if changed_view_tables:
                marks[_PINNED] = [
                    *marks.get(_PINNED, []),
                    *_list_table_folders(latest, changed_view_tables),
                ]
            manifest = {
                "tables": {name: asdict(table) for name, table in tables.items()},
                "marks": marks,
            }
            if self._folder.create_json(_release_file(latest.number + 1), manifest):
                return (
                    latest.number + 1,
                    bool(marks.get(_PINNED)) or _VIEWS in self._new_marks,
                )

    def _current_folders(self, name: str) -> list[str]:
        return self._tables[name].folders if self.has(name) else []

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        target = f"{name}/write=w{uuid.uuid4().hex}"
        df.write.parquet(self._folder.path(target), partitionBy=partition_by)
        return (
            [f"{target}/{partition}" for partition in self._folder.children(target)]
            if partition_by
            else [target]
        )

    def _record(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        partition_by: str | None = None,
    ) -> None:
        visible_fields = [
            field
            for field in schema
            if not (field.name == partition_by and field.name.startswith("_"))
        ]
        table = _Table(StructType(visible_fields).jsonValue(), folders, partition_by)
        if self._run and not self._folder.create_json(
            f"{self._run}/{name}.json", asdict(table)
        ):
            raise FileExistsError(
                f"{self._folder.path(self._run)} has already stored {name}"
            )
        self._tables[name] = table
        self.written.add(name)


class Warehouse:
    """Named tables under one root directory. Supports concurrent readers and one writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at ``root``, or create one in the session's shared directory."""
        self.spark = spark
        self.folder = Folder(spark, root or new_work_folder(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release. Use a single release for consistent reads across tables."""
        return Release(self.spark, self.folder, _find_latest_release(self.folder))

    def draft(self, run_id: str | None = None) -> Draft:
        """Start the next release, or resume the one started by ``run_id``."""
        return Draft(self.spark, self.folder, run_id)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite one table and publish it."""
        draft = self.draft()
        draft.replace(name, df, partition_by)
        draft.publish()

    def superseded(self) -> list[str]:
        """List write paths not referenced by the latest release or a view, including those of running jobs."""
        release = self.current()
        paths = [
            *_list_table_folders(release, release._tables),
            *release.marks.get(_PINNED, []),
        ]
        referenced_writes = {"/".join(path.split("/")[:2]) for path in paths}
        writes = (
            f"{table}/{child}"
            for table in self.folder.children("")
            for child in self.folder.children(table)
            if child.startswith("write=")
        )
        return [
            self.folder.path(write)
            for write in writes
            if write not in referenced_writes
        ]


def _list_table_folders(release: Release, names: Iterable[str]) -> list[str]:
    return [
        path
        for name in names
        if release.has(name)
        for path in release._tables[name].folders
    ]


def _refresh_views(release: Release) -> None:
    def quote_identifier(identifier: str) -> str:
        return "`" + identifier.replace("`", "``") + "`"

    def build_scan_sql(table: str) -> str:
        selects = (
            f"SELECT * FROM parquet.{quote_identifier(path)}"
            for path in release.folders(table)
        )
        return f"({' UNION ALL '.join(selects)})"

    for view in release.marks[_VIEWS].values():
        schema = quote_identifier(view["schema"])
        name = quote_identifier(view["name"])
        query = view["query"].format(
            **{
                placeholder: build_scan_sql(table)
                for placeholder, table in view["tables"].items()
            }
        )
        release.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        release.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")


def _rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column if the write could otherwise create too many files per partition.

    Rebalancing splits large partitions across tasks, so a skewed partition does not become a bottleneck.
    """
    needs_rebalance = (
        partition_by and shuffle_partitions(df.sparkSession) > _MAX_FILES_PER_PARTITION
    )
    return df.hint("rebalance", partition_by) if needs_rebalance else df


def _release_file(number: int) -> str:
    return f"_releases/{number:010d}.json"


def _find_latest_release(folder: Folder) -> int:
    """Find the latest release number by exponential search. Releases are numbered from 1 without gaps."""

    def is_missing(number: int) -> bool:
        return not folder.exists(_release_file(number))

    upper_bound = next(2**power for power in itertools.count() if is_missing(2**power))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
