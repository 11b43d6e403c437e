"""Item pair co-occurrence counts across baskets, with bounded work per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    pmod,
    xxhash64,
)

from starhaul.operators.joins import lookup, lookup_each
from starhaul.session import work_table

TILE_ITEMS = 64
MAX_HELD_BACK = 32


def find_large_baskets(items: DataFrame, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Return ``basket`` and ``size`` for baskets larger than one tile. ``items`` must be deduplicated."""
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    return sizes.filter(col("size") > tile_items)


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` in at least ``min_baskets`` baskets, with exact counts in ``baskets``.

    ``items`` must have distinct ``(basket, item)`` rows. Large baskets are never exploded from a single row:

    * The largest are excluded from candidate generation. There are fewer than ``min_baskets`` of them, so they
      cannot make a pair frequent on their own and only add to the counts of candidates from other baskets.
    * The remaining large baskets are split into tiles, which are distributed across the cluster.
    """
    large_baskets = work_table(find_large_baskets(items, tile_items))
    largest_baskets = large_baskets.orderBy(desc("size"), "basket").take(
        min(min_baskets - 1, MAX_HELD_BACK)
    )
    is_deferred = col("basket").isin([row.basket for row in largest_baskets])

    counts = count_tile_pairs(
        _build_tiles(items.filter(~is_deferred), large_baskets, tile_items)
    )
    memberships = items.filter(is_deferred).groupBy("item").agg(collect_list("basket"))
    counts = lookup_each(
        counts,
        {
            f"item_{side}": memberships.toDF(f"item_{side}", f"held_{side}")
            for side in "ab"
        },
    )
    extra = (
        "if(held_a IS NULL OR held_b IS NULL, 0, size(array_intersect(held_a, held_b)))"
    )
    return counts.selectExpr(
        "item_a", "item_b", f"baskets + {extra} AS baskets"
    ).filter(col("baskets") >= min_baskets)


def count_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Count item pairs from the short ``left`` and ``right`` arrays of each tile, using map-side aggregation."""
    left_exploded = tiles.select(explode("left").alias("item_a"), "right")
    pairs = left_exploded.select("item_a", explode("right").alias("item_b")).filter(
        "item_a < item_b"
    )
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _build_tiles(
    items: DataFrame, large_baskets: DataFrame, tile_items: int
) -> DataFrame:
    """Build rows of ``left`` and ``right`` item arrays that cover each ordered pair in a basket exactly once."""
    sized = lookup(items, large_baskets, "basket").withColumn(
        "chunks", expr(f"ceil(nvl(size, 1) / {tile_items})")
    )
    chunks = sized.groupBy(
        "basket", "chunks", pmod(xxhash64("item"), "chunks").alias("chunk")
    )
    chunks = work_table(
        chunks.agg(collect_list("item").alias("items")).filter(
            "chunks > 1 OR size(items) > 1"
        )
    )

    single_tiles = chunks.filter("chunks = 1").selectExpr(
        "items AS left", "items AS right"
    )
    replicas = chunks.filter("chunks > 1").selectExpr(
        "basket", "chunk", "explode(sequence(0, chunks - 1))", "items"
    )
    left = replicas.toDF("basket", "row", "column", "left")
    right = replicas.toDF("basket", "column", "row", "right")
    return single_tiles.unionByName(
        left.join(right.hint("merge"), ["basket", "row", "column"]).select(
            "left", "right"
        )
    )
