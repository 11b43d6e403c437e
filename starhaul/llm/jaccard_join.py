"""Exact Jaccard similarity self-join over sets, returning either pairs or connected components.

With elements sorted by ascending frequency, the first two that similar sets share lie in a short prefix of each.
Following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018), small ("light") sets
enumerate the two-element subsets of their prefix and join on them, while large ("heavy") sets scan the posting
lists of their prefix elements. The size boundary between the two is chosen to minimize the estimated cost.

When only components are needed, pairs within an already connected cluster are skipped, so a group of n near
duplicates takes about n comparisons. Joins read materialized tables so that Spark can split skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starhaul.functions.columns import alias_columns
from starhaul.llm.frames import Scratch
from starhaul.operators.components import contract_to_stars
from starhaul.session import estimated_bytes

# Sets in a posting list longer than this are first compared with the list's hub (its most central set).
LONG_POSTING_LIST_SIZE = 32

# Comparisons within a group are split into square tiles of about this many sets per side.
TILE_SETS = 256

# Shuffling, counting and writing one subset costs about as much as scanning this many posting list entries.
SUBSET_COST = 256

# Target size of the materialized edges that each task contracts in memory.
_CONTRACTION_BUFFER_BYTES = 8 * 2**20


def find_similar_pairs(
    sets: DataFrame, percent: int, max_light_size: int | None, scratch: Scratch
) -> DataFrame:
    """Return ``(high, low, overlap)`` for each pair of sets with a Jaccard similarity of at least ``percent``.

    ``sets`` must be a materialized table of ``(node, elements)``.
    """
    sorted_sets = scratch(_build_prefixes(sets, percent, scratch))
    prefixes = sorted_sets.drop("shared").withColumn("cluster", col("node"))
    return scratch(
        _verify_pairs(
            _candidate_pairs(prefixes, percent, max_light_size, scratch),
            sorted_sets,
            percent,
        )
    )


def cluster_similar_sets(
    sets: DataFrame, percent: int, max_light_size: int | None, scratch: Scratch
) -> DataFrame:
    """Return ``(node, cluster)`` for every node except the smallest in each connected component.

    ``sets`` must be a materialized table of ``(node, elements)``. Edges connect sets with a Jaccard similarity of
    at least ``percent``, and ``cluster`` is the smallest node in the component.
    """
    sorted_sets = scratch(_build_prefixes(sets, percent, scratch))

    def find_edges(pairs: DataFrame) -> DataFrame:
        return scratch(_verify_pairs(pairs, sorted_sets, percent).drop("overlap"))

    clusters = _compute_clusters(
        find_edges(_pairs_with_hubs(sorted_sets, percent, scratch))
    )
    prefixes = sorted_sets.drop("shared").join(clusters, "node", "left")
    prefixes = scratch(prefixes.withColumn("cluster", coalesce("cluster", "node")))
    return _compute_clusters(
        find_edges(_candidate_pairs(prefixes, percent, max_light_size, scratch)).union(
            clusters
        )
    )


def _candidate_pairs(
    prefixes: DataFrame, percent: int, max_light_size: int | None, scratch: Scratch
) -> DataFrame:
    """Return distinct candidate pairs, including every similar pair of sets from different clusters."""
    postings = _filter_unresolved_groups(
        _posting_list_entries(prefixes, "cluster", "rank", "reach"), scratch
    )
    boundary = (
        choose_size_boundary(postings.select("size", *_estimate_costs()))
        if max_light_size is None
        else max_light_size
    )

    # Sets small enough to match on a single shared element would be missed by the two-element subset join.
    is_light = col("size").between(100 // percent + 1, boundary)
    entries = postings.drop("rank", "reach").withColumn("searches", ~is_light)
    if boundary:
        subsets = _filter_unresolved_groups(
            _subset_entries(postings.filter(is_light), prefixes.filter(is_light)),
            scratch,
        )
        entries = entries.unionByName(subsets.withColumn("searches", lit(True)))
    return _cross_cluster_candidates(entries, percent).distinct()


def choose_size_boundary(costs: DataFrame) -> int:
    """Return the ``size`` cutoff (a power of two, or 0) at which subset enumeration saves most over list scans."""
    saving = col("scan_cost").cast("double") - col("subset_cost")
    boundaries = [0, *(2**power for power in range(31))]
    savings = costs.agg(
        *(zeroifnull(F.sum(when(col("size") <= size, saving))) for size in boundaries)
    ).first()
    return boundaries[np.argmax(savings)]


def _estimate_costs() -> list[Column]:
    """Estimate each posting's cost of scanning other clusters' sets and of enumerating the subsets it starts."""
    return [
        expr("outsiders + if(cluster = main_cluster, 0, insiders) AS scan_cost"),
        expr(f"{SUBSET_COST}L * (reach - rank) AS subset_cost"),
    ]


def _build_prefixes(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Compute each set's ``shared`` elements (those also in another set, rarest first) and their ``prefix``.

    The first element shared with a similar set is within the first ``reach`` positions, and the second is within
    the first ``reach + 1``.
    """
    postings = sets.select(
        "node",
        F.size("elements").cast("long").alias("size"),
        explode("elements").alias("key"),
    )
    counts = scratch(postings.groupBy("key").count().filter("count > 1"))
    sorted_keys = sort_array(collect_list(struct("count", "key")))["key"]
    sorted_sets = (
        postings.join(counts, "key")
        .repartition("node")
        .groupBy("node", "size")
        .agg(sorted_keys.alias("shared"))
    )
    probe_length = expr(f"int(size(shared) - (size * {percent} + 99) div 100 + 1)")
    return sorted_sets.filter(probe_length > 0).withColumns(
        {
            "n_shared": F.size("shared"),
            "reach": probe_length,
            "prefix": F.slice("shared", 1, probe_length + 1),
        }
    )


def _index_entry(first: Column, second: Column | None = None) -> list[Column]:
    """Build a set's inverted index entry for one or two prefix elements, given their ranks.

    A pair only needs to be generated for its earliest shared elements, where ``rest`` bounds its overlap. Sets with
    the same element ``before`` the first or ``between`` the two are already paired under an earlier key.
    """
    prefix, node = col("prefix"), col("node")
    fields = {
        "node": node,
        "size": "size",
        "before": coalesce(get(prefix, first - 1), node),
    }
    if second is None:
        return alias_columns(
            fields
            | {"key": prefix[first], "between": node, "rest": col("n_shared") - first}
        )
    between = when(second > first + 1, prefix[second - 1]).otherwise(node)
    subset_key = xxhash64(prefix[first], prefix[second])
    return alias_columns(
        fields
        | {"key": subset_key, "between": between, "rest": col("n_shared") - second + 1}
    )


def _posting_list_entries(sets: DataFrame, *kept: str) -> DataFrame:
    ranked = sets.withColumn("rank", explode(sequence(lit(0), col("reach") - 1)))
    return ranked.select(*_index_entry(col("rank")), *kept)


def _subset_entries(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Build an index entry for each two-element prefix subset whose first element has an unresolved posting list."""
    first_ranks = postings.select("node", "rank").join(sets, "node")
    rank_pairs = first_ranks.withColumn(
        "second", explode(sequence(col("rank") + 1, "reach"))
    )
    return rank_pairs.select(*_index_entry(col("rank"), col("second")), "cluster")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return overlap.cast("long") * (100 + percent) >= (size + other_size) * percent


def _passes_positional_filter(left: Column, right: Column, percent: int) -> Column:
    return _meets_jaccard_threshold(
        least(left["rest"], right["rest"]), left["size"], right["size"], percent
    )


def _canonical_pair(left: Column, right: Column) -> list[Column]:
    return [greatest(left, right).alias("high"), least(left, right).alias("low")]


def _pairs_with_hubs(
    sorted_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Pair each set in a long posting list with the hub of its longest list that passes the positional filter.

    A list's hub is the set with the smallest fraction of elements rarer than the list's key.
    """
    entry = struct(
        (col("rest") / col("size")).alias("centrality"), "node", "size", "rest"
    )
    entries = _posting_list_entries(sorted_sets).select("key", entry.alias("own"))
    list_stats = entries.groupBy("key").agg(
        count("*").alias("members"), F.max("own").alias("hub")
    )
    pairs = entries.join(
        scratch(list_stats.filter(col("members") > LONG_POSTING_LIST_SIZE)), "key"
    )
    candidates = pairs.filter(
        expr("own.node != hub.node")
        & _passes_positional_filter(col("own"), col("hub"), percent)
    )
    best_hubs = candidates.groupBy("own.node").agg(
        F.max(struct("members", "hub")).alias("best")
    )
    return best_hubs.select(*_canonical_pair(col("node"), col("best.hub.node")))


def _filter_unresolved_groups(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep entries whose group may yield new cross-cluster pairs, annotated with the group's largest cluster."""
    min_max_aggs = {
        f"{agg_fn.__name__}_{name}": (agg_fn, name)
        for agg_fn in (F.min, F.max)
        for name in ("before", "between")
    }
    cluster_stats = entries.groupBy("key", "cluster").agg(
        count("*").alias("members"),
        *(agg_fn(name).alias(alias) for alias, (agg_fn, name) in min_max_aggs.items()),
    )
    groups = cluster_stats.groupBy("key").agg(
        F.sum("members").alias("members"),
        F.max(struct("members", "cluster")).alias("main"),
        *(agg_fn(alias).alias(alias) for alias, (agg_fn, _) in min_max_aggs.items()),
    )
    is_unresolved = "members > main.members AND min_before < max_before AND min_between < max_between"
    groups = groups.filter(is_unresolved).selectExpr(
        "key",
        "main.cluster AS main_cluster",
        "main.members AS insiders",
        "members - main.members AS outsiders",
    )
    return scratch(entries.join(scratch(groups), "key"))


def _cross_cluster_candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Generate each group's cross-cluster candidate pairs, skipping those known to share an earlier key.

    Light sets join with each other on subsets. Heavy sets probe posting lists, which contain both kinds of set.
    Each group's largest cluster occupies its last tiles, which are never compared with each other.
    """
    in_main = col("cluster") == col("main_cluster")
    other_tiles, main_tiles = (
        ceil(col(name) / TILE_SETS) for name in ("outsiders", "insiders")
    )
    tiled = entries.select(
        "key",
        when(in_main, other_tiles + pmod(F.hash("node"), main_tiles))
        .otherwise(pmod(F.hash("node"), other_tiles))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                when(in_main, other_tiles).otherwise(other_tiles + main_tiles) - 1,
            )
        ).alias("partner"),
        struct(
            "node", "cluster", "size", "rest", "before", "between", "searches"
        ).alias("entry"),
    )
    probes = tiled.filter("entry.searches").toDF("key", "row", "column", "one")
    pairs = probes.join(
        tiled.toDF("key", "column", "row", "other"), ["key", "row", "column"]
    )
    is_new_pair = expr(
        "one.cluster != other.cluster AND one.before != other.before AND one.between != other.between"
        " AND (one.node < other.node OR NOT other.searches)"
    )
    candidates = pairs.filter(
        is_new_pair & _passes_positional_filter(col("one"), col("other"), percent)
    )
    return candidates.select(*_canonical_pair(col("one.node"), col("other.node")))


def _verify_pairs(pairs: DataFrame, sorted_sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose full sets meet the Jaccard threshold, with their ``overlap``."""
    sets = sorted_sets.select("node", struct("size", "shared"))
    joined = pairs.join(sets.toDF("high", "one"), "high").join(
        sets.toDF("low", "other"), "low"
    )
    overlap = F.size(array_intersect("one.shared", "other.shared"))
    similar = joined.filter(
        _meets_jaccard_threshold(overlap, col("one.size"), col("other.size"), percent)
    )
    return similar.select("high", "low", overlap.alias("overlap"))


def _compute_clusters(edges: DataFrame) -> DataFrame:
    """Compute ``(node, cluster)`` from materialized edges, contracting each partition first to save global passes."""
    coalesced = edges.coalesce(estimated_bytes(edges) // _CONTRACTION_BUFFER_BYTES + 1)
    return contract_to_stars(
        coalesced.mapInArrow(_contracted, "high long, low long")
    ).toDF("node", "cluster")


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to emit an edge from each non-root node to the smallest node in its local component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(*(nodes.to_pylist() for nodes in batch.columns), strict=True):
            low, high = sorted(map(find_root, edge))
            if low < high:
                parents[high] = low
    yield pa.record_batch(
        [
            pa.array(nodes, pa.int64())
            for nodes in (list(parents), map(find_root, parents))
        ],
        ["high", "low"],
    )
