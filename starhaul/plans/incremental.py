"""Incremental loads that apply change batches to stored tables instead of reloading them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starhaul.functions.columns import alias_columns
from starhaul.functions.dates import month_start, parse_date
from starhaul.operators.changes import (
    CHANGE_COLUMNS,
    LINE_ID,
    apply_changes,
    is_live,
    latest_changes,
)
from starhaul.operators.joins import filter_by_ids, exclude_ids
from starhaul.plans.ranges import IdRanges
from starhaul.plans.versions import VersionMerge, clear_versions
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.session import checkpoint, run_together
from starhaul.sources.warehouse import Partitions, Warehouse

log = logging.getLogger(__name__)

MONTHLY_FACTS = "fact_lines"

_FACT_BATCHES = "fact_line_batches"
_FACT_VERSIONS = "fact_line_versions"
_STAGING = WAREHOUSE_NAMES.staging
_STAGING_VERSIONS = "staging_versions"
_STAGING_LAYOUT = "_id_range"


def store_mergeable_staging(staging: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the staging table, partitioned by line id range so that merges avoid a full rewrite."""
    draft = warehouse.draft()
    ranges = IdRanges().split_for(staging.select(LINE_ID))
    draft.replace(_STAGING, _with_layout(staging, ranges), partition_by=_STAGING_LAYOUT)
    clear_versions(draft, _STAGING_VERSIONS)
    draft.publish()


def merge_into_staging(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge changes into the staging table and return it. The old version stays readable during the merge.

    Changes older than those already merged are ignored. Only id ranges with newer changes are rewritten,
    and split if they have grown too large. The first merge after a full load partitions the table by id range.
    """
    draft = warehouse.draft()
    is_partitioned = draft.is_partitioned_by(_STAGING, _STAGING_LAYOUT)
    if not is_partitioned:
        clear_versions(draft, _STAGING_VERSIONS)
    versions = VersionMerge.plan(
        draft, _STAGING_VERSIONS, changes.select(*CHANGE_COLUMNS)
    )
    ranges = (
        IdRanges.of_folders(draft.folders(_STAGING)) if is_partitioned else IdRanges()
    )
    partitions = (
        Partitions.of(_with_layout(versions.winners, ranges), _STAGING_LAYOUT)
        if is_partitioned
        else None
    )
    lines = draft.read(_STAGING, partitions)
    ranges = ranges.split_for(
        lines.select(LINE_ID).union(versions.winners.select(LINE_ID))
    )
    merged = _with_layout(apply_changes(lines, versions.winning(changes)), ranges)

    def write_staging() -> None:
        if partitions:
            draft.replace_partitions(_STAGING, merged, partitions)
        else:
            draft.replace(_STAGING, merged, partition_by=_STAGING_LAYOUT)

    run_together(draft.spark, [versions.store, write_staging])
    draft.publish()
    return draft.read(_STAGING)


def load_monthly_facts(staging: DataFrame, warehouse: Warehouse) -> None:
    """Initialise a fact table with line ids, partitioned by order month, and reset its batch and version history."""
    draft = warehouse.draft()
    draft.replace(MONTHLY_FACTS, _monthly_facts(staging), partition_by="order_month")
    clear_versions(draft, _FACT_VERSIONS)
    clear_versions(draft, _FACT_BATCHES)
    draft.publish()


def apply_fact_batch(changes: DataFrame, warehouse: Warehouse, batch_name: str) -> bool:
    """Apply one batch to the monthly facts, rewriting only the affected month partitions.

    The batch name is published atomically with the data, so a batch is applied exactly once, even if
    retried. Returns whether this call applied it.
    """
    draft = warehouse.draft()
    facts = draft.read(MONTHLY_FACTS)
    batch_record = draft.spark.range(0, 1, 1, 1).select(lit(batch_name).alias("name"))
    if (
        not draft.read_or_empty(_FACT_BATCHES, batch_record)
        .filter(col("name") == batch_name)
        .isEmpty()
    ):
        log.info("Batch %s is already applied", batch_name)
        return False

    versions = VersionMerge.plan(draft, _FACT_VERSIONS, changes.select(*CHANGE_COLUMNS))
    changed_ids = versions.winners.select(LINE_ID)
    upserts = checkpoint(
        _monthly_facts(latest_changes(versions.winning(changes)).filter(is_live()))
    )
    removed = filter_by_ids(facts.select(LINE_ID, "order_month"), changed_ids)
    months = Partitions.of(
        removed.unionByName(upserts.select(*removed.columns)), "order_month"
    )

    merged = exclude_ids(draft.read(MONTHLY_FACTS, months), changed_ids).unionByName(
        upserts
    )
    run_together(
        draft.spark,
        [
            versions.store,
            lambda: draft.replace_partitions(MONTHLY_FACTS, merged, months),
        ],
    )
    draft.append(_FACT_BATCHES, batch_record)
    draft.publish()
    log.info("Batch %s rewrote %d months", batch_name, len(months.names))
    return True


def _with_layout(lines: DataFrame, ranges: IdRanges) -> DataFrame:
    return lines.withColumn(_STAGING_LAYOUT, ranges.range_of(LINE_ID))


def _monthly_facts(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_date", parse_date("order_date")).select(
        LINE_ID,
        "order_id",
        "customer_id",
        col("product_card_id").alias("product_id"),
        "category_id",
        month_start("order_date").alias("order_month"),
        "order_date",
        *alias_columns(
            {
                "quantity": "order_item_quantity",
                "sales": "sales",
                "profit": "order_profit_per_order",
            }
        ),
        "delivery_status",
    )
