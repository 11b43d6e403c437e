"""Jobs that load and profile the archived extracts in a data directory.

Jobs that write tables use the warehouse at ``target``, which defaults to a new one in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starhaul.ingest.deliveries import audit_headers, parse_deliveries
from starhaul.ingest.profiles import (
    DATE_COLUMNS,
    preview_dates,
    profile_dates,
    profile_schema,
)
from starhaul.ingest.staging import QUARANTINE_TABLE, load_with_quarantine, to_staging
from starhaul.schema import EXTRACT_HEADERS, WAREHOUSE_NAMES, staging_name
from starhaul.sources.extracts import (
    parse_archive_fields,
    parse_archive,
    read_archive_via_csv,
)
from starhaul.sources.tables import DataFolder, store_table
from starhaul.sources.warehouse import Warehouse


def load_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived extract as CSV files and load all records into staging."""
    records = read_archive_via_csv(DataFolder(spark, data_dir).read("extract_lines"))
    return store_table(
        Warehouse(spark, target), WAREHOUSE_NAMES.staging, to_staging(records)
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the extract's column types from its values, to catch schema problems before a load."""
    records = parse_archive(DataFolder(spark, data_dir).read("extract_lines"))
    return profile_schema(records.select(*EXTRACT_HEADERS))


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the extract's order and shipping dates can be parsed."""
    date_headers = [
        header for header in EXTRACT_HEADERS if staging_name(header) in DATE_COLUMNS
    ]
    records = parse_archive_fields(
        DataFolder(spark, data_dir).read("extract_lines"), date_headers
    )
    preview_dates(records)
    return profile_dates(records)


def extract_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load valid records into staging and return the quarantined records with their rejection reasons."""
    warehouse = Warehouse(spark, target)
    load_with_quarantine(DataFolder(spark, data_dir).read("extract_lines"), warehouse)
    return warehouse.read(QUARANTINE_TABLE).drop("line_text")


def load_drifting_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load depot files with mixed encodings and headers into one staging table."""
    staging = parse_deliveries(DataFolder(spark, data_dir).read("extract_files"))
    return store_table(Warehouse(spark, target), WAREHOUSE_NAMES.staging, staging)


def extract_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit depot files for missing, unexpected or reordered headers and for duplicate deliveries."""
    return audit_headers(DataFolder(spark, data_dir).read("extract_files"))
