"""Market basket and account analyses on a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starhaul.mining.accounts import find_linked_accounts
from starhaul.mining.baskets import (
    find_frequent_product_pairs,
    find_frequent_product_sets,
)
from starhaul.mining.centrality import compute_product_ranks
from starhaul.mining.matching import MATCH_COLUMNS, find_similar_accounts
from starhaul.sources.tables import open_star


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their association strength."""
    return find_frequent_product_pairs(open_star(spark, data_dir).facts)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size as candidates for product bundles."""
    return find_frequent_product_sets(open_star(spark, data_dir).facts)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph, to decide what to stock everywhere."""
    return compute_product_ranks(open_star(spark, data_dir).facts)


def customer_account_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or address."""
    return find_linked_accounts(open_star(spark, data_dir).staging)


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts from staging and ``customer_accounts`` (if present) by fuzzy name and address matching."""
    star = open_star(spark, data_dir)
    accounts = star.staging.select("customer_id", *MATCH_COLUMNS)
    if star.source.has("customer_accounts"):
        accounts = accounts.unionByName(star.source.read("customer_accounts"))
    return find_similar_accounts(accounts)
