"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration rewires edges towards the
minimum node of their component without increasing the edge count. Iterations grow logarithmically with path length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from starhaul.operators.joins import lookup
from starhaul.session import work_table


def build_shared_value_edges(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build ``(high, low)`` edges connecting all nodes with the same values in ``value_cols``.

    Each node links only to the minimum node with that value, so a value shared by n nodes yields n - 1 edges.
    """
    node_bounds = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("highest")
    )
    shared_values = node_bounds.filter("low < highest").drop("highest")
    edges = lookup(df, shared_values, value_cols, "inner").select(
        col(node_col).alias("high"), "low"
    )
    return edges.filter("high > low").distinct()


def label_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``group_id`` (the component's minimum node) and ``group_size`` to ``nodes``.

    ``edges`` has the columns ``high`` and ``low``, the larger and smaller endpoint of each edge.
    """
    stars = contract_to_stars(edges)
    sizes = stars.groupBy(col("low").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    leaves = lookup(stars.toDF(node_col, "group_id"), sizes, "group_id")
    members = leaves.unionByName(sizes.withColumn(node_col, col("group_id")))
    defaults = {
        "group_id": coalesce("group_id", node_col),
        "group_size": coalesce("group_size", lit(1)),
    }
    return lookup(nodes, members, node_col).withColumns(defaults)


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to the minimum node of its component."""
    edges = work_table(edges.select("high", "low"))
    while not _is_star_forest(edges):
        edges = work_table(_small_star(work_table(_large_star(edges))))
    return edges


def _smallest_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("high").alias(name)).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(edges, _smallest_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "nvl(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _smallest_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("downward"), count("*").alias("degree")
    )
    return degrees.filter("downward > 0 AND degree > 1").isEmpty()
