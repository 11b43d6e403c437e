"""PageRank over the product co-occurrence graph, with edges weighted by the number of shared orders."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from starhaul.functions.columns import explode_structs, make_struct, union_all
from starhaul.mining.baskets import basket_items
from starhaul.operators.cooccurrence import (
    TILE_ITEMS,
    find_large_baskets,
    count_tile_pairs,
)
from starhaul.operators.joins import MAX_SALTS, lookup, lookup_each
from starhaul.operators.running import running
from starhaul.session import work_table

_ITERATIONS_PER_PLAN = 5

# A node with more rows than this in a hop is salted across several tasks.
ROWS_PER_SALT = 100_000


class _Hop(NamedTuple):
    """Edges on which ``node`` sends ``factor`` times its score to ``receiver``, and salt counts for any hot nodes."""

    rows: DataFrame
    hot: DataFrame | None


def compute_product_ranks(
    facts: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return each product's number of ``neighbors`` and PageRank ``score`` after ``iterations``. Scores sum to 1.

    Small orders are aggregated into weighted edges once. A large order is never expanded into pairwise edges: it
    becomes a hub node that sums its products' contributions and sends each product the total minus its own. This
    gives the same result at a cost linear in the order's size.
    """
    items = basket_items(facts)
    # Dense node ids let a set of products be stored as a compact bitset.
    products = work_table(
        running(items.select("item").distinct(), ["item"], position="node")
    )
    # Hubs are nodes with negative ids. Materialize them so the generated ids stay stable.
    large_baskets = work_table(
        find_large_baskets(items, tile_items).withColumn(
            "hub", -1 - monotonically_increasing_id()
        )
    )
    basket_nodes = lookup_each(items, {"basket": large_baskets, "item": products})
    hubs = work_table(
        basket_nodes.filter("hub IS NOT NULL").select("hub", "node", "size")
    )
    edges = work_table(_links(basket_nodes.filter("hub IS NULL")))

    weights = union_all(
        [edges.select("node", "weight"), hubs.selectExpr("node", "size - 1 AS weight")]
    )
    degrees = work_table(weights.groupBy("node").agg(F.sum("weight").alias("degree")))
    hops = (
        _build_direct_hops(edges, degrees)
        if hubs.isEmpty()
        else _build_pooled_hops(edges, hubs, degrees)
    )

    # Isolated products all have the same score, so track it as a single scalar.
    num_products = products.count()
    num_isolated = num_products - degrees.count()
    isolated_score = 1 / max(num_products, 1)
    scores = degrees.select("node", lit(isolated_score).alias("score"))
    for iteration in range(1, iterations + 1):
        isolated_score = (1 - damping + damping * num_isolated * isolated_score) / max(
            num_products, 1
        )
        scores = reduce(_propagate_scores, hops, scores).withColumn(
            "score", isolated_score + damping * col("score")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = work_table(scores)

    ranked = products.join(_count_neighbors(edges, hubs), "node", "left").join(
        scores, "node", "left"
    )
    return ranked.select(
        col("item").alias("product_id"),
        zeroifnull("neighbors").alias("neighbors"),
        coalesce("score", lit(isolated_score)).alias("score"),
    )


def _links(basket_nodes: DataFrame) -> DataFrame:
    """Build ``(node, neighbor, weight)`` edges in both directions from baskets that fit in one tile."""
    baskets = basket_nodes.groupBy("basket").agg(collect_list("node").alias("nodes"))
    pairs = count_tile_pairs(baskets.selectExpr("nodes AS left", "nodes AS right"))
    directions = [
        make_struct(node="item_a", neighbor="item_b"),
        make_struct(node="item_b", neighbor="item_a"),
    ]
    return pairs.select(explode_structs(directions), col("baskets").alias("weight"))


def _build_direct_hops(edges: DataFrame, degrees: DataFrame) -> list[_Hop]:
    """Build an iteration for a graph without hubs: a single hop along the edges."""
    transitions = lookup(edges, degrees, "node").selectExpr(
        "node", "neighbor AS receiver", "weight / degree AS factor"
    )
    return [_salted(transitions)]


def _build_pooled_hops(
    edges: DataFrame, hubs: DataFrame, degrees: DataFrame
) -> list[_Hop]:
    """Build an iteration for a graph with hubs: a gather hop into each product and hub, then a scatter hop."""
    gather_edges = [
        degrees.selectExpr("node", "node AS receiver"),
        hubs.selectExpr("node", "hub AS receiver"),
    ]
    scatter_edges = [
        edges.selectExpr("node", "neighbor AS receiver", "weight AS factor"),
        hubs.selectExpr("hub AS node", "node AS receiver", "1 AS factor"),
        hubs.groupBy("node")
        .count()
        .selectExpr("node", "node AS receiver", "-count AS factor"),
    ]
    normalized_edges = lookup(union_all(gather_edges), degrees, "node").selectExpr(
        "node", "receiver", "1 / degree AS factor"
    )
    return [_salted(normalized_edges), _salted(union_all(scatter_edges))]


def _salted(rows: DataFrame) -> _Hop:
    """Materialize a hop once, salting the rows of hot nodes. Fewer than ``MAX_SALTS`` nodes can be hot."""
    rows = work_table(rows)
    rows_per_salt = max(ROWS_PER_SALT, rows.count() // MAX_SALTS + 1)
    hot_nodes = work_table(
        rows.groupBy("node")
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .filter("salts > 1")
    )
    if hot_nodes.isEmpty():
        return _Hop(rows, None)
    salted_rows = rows.join(broadcast(hot_nodes), "node", "left").withColumn(
        "salt", expr("pmod(receiver, nvl(salts, 1))")
    )
    return _Hop(work_table(salted_rows.drop("salts")), broadcast(hot_nodes))


def _propagate_scores(scores: DataFrame, hop: _Hop) -> DataFrame:
    # Every iteration reuses the hop's shuffle. Without hot nodes, scores are already partitioned by the join key.
    join_keys = ["node"]
    if hop.hot is not None:
        exploded_salts = expr("explode(sequence(0, nvl(salts, 1) - 1))")
        scores = scores.join(hop.hot, join_keys, "left").withColumn(
            "salt", exploded_salts
        )
        join_keys = ["node", "salt"]
    joined = hop.rows.join(scores.hint("shuffle_hash"), join_keys)
    return joined.groupBy(col("receiver").alias("node")).agg(
        expr("sum(score * factor) AS score")
    )


def _count_neighbors(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Count each product's distinct co-occurring products by OR-ing bitsets of 64 products per word."""

    def build_bitsets(
        rows: DataFrame, key_column: str, member_column: str
    ) -> DataFrame:
        grouped = rows.groupBy(key_column, expr(f"{member_column} div 64 AS word"))
        return grouped.agg(
            expr(f"bit_or(shiftleft(1L, int({member_column} % 64))) AS bits")
        )

    direct_neighbors = build_bitsets(edges, "node", "neighbor").withColumn(
        "holds_itself", lit(0)
    )
    hub_neighbors = lookup(hubs, build_bitsets(hubs, "hub", "node"), "hub").withColumn(
        "holds_itself", lit(1)
    )
    return (
        direct_neighbors.unionByName(hub_neighbors.select(*direct_neighbors.columns))
        .groupBy("node", "word")
        .agg(
            bit_count(bit_or("bits")).alias("reached"),
            F.max("holds_itself").alias("holds_itself"),
        )
        .groupBy("node")
        .agg((F.sum("reached") - F.max("holds_itself")).alias("neighbors"))
    )
