"""A storage-agnostic interface for reading and overwriting star schema tables."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starhaul.schema import DATA_FOLDER_NAMES, TABLE_SCHEMAS, WAREHOUSE_NAMES, StarNames
from starhaul.sources.files import Folder
from starhaul.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class TableSource(Protocol):
    """A source of named tables: a data folder, a warehouse, a warehouse release or a database."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""


class TableStore(TableSource, Protocol):
    """A source whose tables can be overwritten."""

    def replace(self, name: str, df: DataFrame) -> int | None:
        """Overwrite the table ``name`` with ``df``. Return the row count if the store computes one."""


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of part files."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` exists."""
        return Folder(self.spark, self.path).exists(f"{name}.parquet")

    def version(self, name: str) -> tuple:
        """Return a fingerprint that changes when the table's files are replaced."""
        return Folder(self.spark, self.path).modified(f"{name}.parquet"), *sorted(
            self.read(name).inputFiles()
        )


@dataclass(frozen=True)
class Star:
    """Accessors for the staging, dimension and fact tables, independent of their physical names."""

    source: TableSource
    names: StarNames = WAREHOUSE_NAMES

    @property
    def staging(self) -> DataFrame:
        """The staging table, with one denormalised row per order line."""
        return self.source.read(self.names.staging)

    @property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self.source.read(self.names.customers)

    @property
    def categories(self) -> DataFrame:
        """The category dimension."""
        return self.source.read(self.names.categories)

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.source.read(self.names.products)

    @property
    def shipping(self) -> DataFrame:
        """The shipping dimension."""
        return self.source.read(self.names.shipping)

    @property
    def regions(self) -> DataFrame:
        """The region dimension."""
        return self.source.read(self.names.regions)

    @property
    def dates(self) -> DataFrame:
        """The date dimension."""
        return self.source.read(self.names.dates)

    @property
    def facts(self) -> DataFrame:
        """The fact table, with one row of keys and measures per order line."""
        return self.source.read(self.names.facts)


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the star schema at ``path`` from the latest warehouse release, falling back to a data folder."""
    release = Warehouse(spark, path).current()
    return (
        Star(release)
        if release.number
        else Star(DataFolder(spark, path), DATA_FOLDER_NAMES)
    )


def store_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table, log its row and column counts, and return the stored table."""
    row_count = store.replace(name, df)
    stored = store.read(name)
    # An Observation would avoid this scan of the file footers, but MLlib cannot apply a model in a session after one.
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %d rows, %d columns",
            name,
            stored.count() if row_count is None else row_count,
            len(stored.columns),
        )
    return stored
