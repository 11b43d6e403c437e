"""Jobs that build individual star schema tables from a data directory or a warehouse.

Jobs that write tables use the warehouse at ``target``, which defaults to a new one in the shared directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starhaul.functions.columns import union_all
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.session import checkpoint, run_together
from starhaul.sources.tables import open_star, store_table
from starhaul.sources.warehouse import Release, Warehouse
from starhaul.star import evolving
from starhaul.star.export import flatten
from starhaul.star.facts import build_order_facts_by_lookup, compute_order_totals


def fact_orders_stored_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild only the fact table, joining staging to the previously loaded dimensions."""
    star = open_star(spark, data_dir)
    return store_table(
        Warehouse(spark, target),
        WAREHOUSE_NAMES.facts,
        build_order_facts_by_lookup(star.staging, star),
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order, with amounts and milestone timestamps."""
    return compute_order_totals(open_star(spark, data_dir).staging)


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest customer attributes into the stored dimension, keeping customers absent from staging."""
    star = open_star(spark, data_dir)
    warehouse = Warehouse(spark, target)
    stored_df = _read_or_initial(
        warehouse.current(), WAREHOUSE_NAMES.customers, star.customers
    )
    merged_df = checkpoint(evolving.upsert_customers(stored_df, star.staging))
    store_table(warehouse, WAREHOUSE_NAMES.customers, merged_df.drop("action"))
    return merged_df


def dim_customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customer segment and location, with validity periods."""
    history_df = evolving.build_customer_history(open_star(spark, data_dir).staging)
    return store_table(Warehouse(spark, target), "dim_customer_history", history_df)


def dim_product_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of product list price and category, with validity periods."""
    history_df = evolving.build_product_history(open_star(spark, data_dir).staging)
    return store_table(Warehouse(spark, target), "dim_product_history", history_df)


def surrogate_keys_extend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new region and shipping members, preserving the surrogate keys that existing facts reference."""
    star = open_star(spark, data_dir)
    draft = Warehouse(spark, target).draft()

    def extend_dimension(
        name: str, dimension: evolving.KeyedDimension, initial_df: DataFrame
    ) -> DataFrame:
        stored_df = _read_or_initial(draft, dimension.table, initial_df)
        versions_df = checkpoint(dimension.staged_versions(star.staging))
        extended_df = store_table(
            draft, dimension.table, dimension.extend(stored_df, versions_df)
        )
        return dimension.describe(stored_df, extended_df, versions_df).select(
            lit(name).alias("dimension"), "*"
        )

    tasks = [
        partial(extend_dimension, "region", evolving.REGION_DIMENSION, star.regions),
        partial(
            extend_dimension, "shipping", evolving.SHIPPING_DIMENSION, star.shipping
        ),
    ]
    members_df = union_all(run_together(spark, tasks))
    draft.publish()
    return members_df


def star_flat_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by month, with exactly one row per fact."""
    warehouse = Warehouse(spark, target)
    warehouse.replace(
        "star_flat", flatten(open_star(spark, data_dir)), partition_by="order_month"
    )
    return warehouse.read("star_flat")


def _read_or_initial(release: Release, name: str, initial_df: DataFrame) -> DataFrame:
    """Read the existing dimension from the target, or return ``initial_df`` on the first run."""
    return release.read(name) if release.has(name) else initial_df
