"""End-to-end refresh and merge jobs over the tables in a data folder.

Each job writes to the warehouse at ``target``, which defaults to a new one in the shared folder.
"""

import uuid
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, lit, xxhash64

from starhaul.analytics.views import publish_catalog_views, view_totals
from starhaul.functions.columns import union_all
from starhaul.functions.money import total
from starhaul.ingest.staging import to_staging
from starhaul.operators.changes import arrival_period
from starhaul.operators.joins import lookup_each
from starhaul.plans import incremental, retention
from starhaul.plans.repair import repair_star, summarise_repaired_members
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.session import checkpoint
from starhaul.sources.extracts import read_archive_via_csv
from starhaul.sources.tables import DataFolder, Star, open_star
from starhaul.sources.warehouse import Warehouse

# Staging columns included in the erasure report, mapped to their output names.
_PERSONAL_COLUMN_ALIASES = {
    "customer_fname": "first_name",
    "customer_lname": "last_name",
    "customer_email": "email",
    "customer_street": "street",
    "customer_zipcode": "zipcode",
    "customer_segment": "segment",
}


def staging_merge_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the staging table, loading it first if it does not exist."""
    warehouse = Warehouse(spark, target)
    if not warehouse.current().has(WAREHOUSE_NAMES.staging):
        incremental.store_mergeable_staging(
            open_star(spark, data_dir).staging, warehouse
        )
    return incremental.merge_into_staging(
        DataFolder(spark, data_dir).read("line_changes"), warehouse
    )


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply the change feed to month-partitioned facts in arrival-time batches, rewriting only affected months."""
    warehouse = Warehouse(spark, target)
    if not warehouse.current().has(incremental.MONTHLY_FACTS):
        incremental.load_monthly_facts(open_star(spark, data_dir).staging, warehouse)
    changes = DataFolder(spark, data_dir).read("line_changes")
    period = arrival_period(changes, batches)
    # Batch names are derived from content, so a batch that has grown since an earlier run is treated as new.
    arrival_bounds = (agg_fn("arrived_at").cast("string") for agg_fn in (F.min, F.max))
    checksum = F.sum(xxhash64("change_id").cast("decimal(28)")).cast("string")
    name_expr = format_string(
        "%d changes from %s to %s, checksum %s", count("*"), *arrival_bounds, checksum
    )
    for batch_index, batch_name in sorted(
        changes.groupBy(period).agg(name_expr).collect()
    ):
        incremental.apply_fact_batch(
            changes.filter(period == batch_index), warehouse, batch_name
        )
    return warehouse.read(incremental.MONTHLY_FACTS)


def star_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema without duplicate or orphan keys, and return each member's origin and fact totals."""
    warehouse = Warehouse(spark, target)
    repair_star(open_star(spark, data_dir), warehouse)
    return summarise_repaired_members(warehouse.current())


def personal_data_retention(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Write staging, the change log and customers with PII erased for customers with no order since ``cutoff``."""
    star = open_star(spark, data_dir)
    warehouse = Warehouse(spark, target)
    sources = {
        WAREHOUSE_NAMES.staging: star.names.staging,
        retention.CHANGE_LOG: retention.CHANGE_LOG,
        WAREHOUSE_NAMES.customers: star.names.customers,
    }
    tables = {name: star.source.read(source) for name, source in sources.items()}
    retention.erase_lapsed_customers(tables, warehouse, cutoff)

    release = warehouse.current()
    df = union_all(
        release.read(name)
        .withColumnsRenamed(_PERSONAL_COLUMN_ALIASES)
        .withColumn("table_name", lit(source))
        for name, source in sources.items()
    )
    columns = [
        "table_name",
        "customer_id",
        "order_item_id",
        *_PERSONAL_COLUMN_ALIASES.values(),
        "sales",
    ]
    return retention.with_erased_flag(
        df.select(*columns), retention.read_erased_ids(release)
    ).select(*columns, "erased")
