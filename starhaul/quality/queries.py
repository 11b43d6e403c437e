"""Data quality reports for a data folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starhaul.quality import feed, integrity, staging
from starhaul.sources.tables import DataFolder, open_star
from starhaul.sources.warehouse import Warehouse


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned fact rows and unreferenced dimension members."""
    return integrity.count_orphan_keys(open_star(spark, data_dir))


def view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dimension view's revenue with the fact table."""
    return integrity.reconcile_views(open_star(spark, data_dir))


def dimension_reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members that a dimension rebuild would affect and the stored facts it would orphan or relabel."""
    return integrity.compute_reload_impact(open_star(spark, data_dir))


def dq_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines in staging, which would be double-counted."""
    return staging.find_duplicate_lines(open_star(spark, data_dir).staging)


def dq_line_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged lines with inconsistencies in their amounts, redundant id columns or dates."""
    return staging.check_line_consistency(open_star(spark, data_dir).staging)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting customer, product or category attributes in staging, which deduplicating by key hides."""
    return staging.find_attribute_conflicts(open_star(spark, data_dir).staging)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label variants that split groups in reports, along with the most frequent spelling of each."""
    return staging.find_label_variants(open_star(spark, data_dir).staging)


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival lag, duplicates and stale changes in the change feed."""
    return feed.compute_feed_health(DataFolder(spark, data_dir).read("line_changes"))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, skew and string length for every staging column."""
    return staging.profile_columns(open_star(spark, data_dir).staging)


def staging_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five raw order and shipping dates per region for manual inspection."""
    return staging.sample_raw_dates(open_star(spark, data_dir).staging)
