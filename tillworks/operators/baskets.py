"""Exact frequent pair and itemset mining over a DataFrame of ``basket, item`` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup, salted_join
from tillworks.sources.scratch import ScratchFolder

# Baskets with more items than this are paired in tiles of about this many items per side.
TILE_SIZE = 128


def find_frequent_pairs(df: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least two baskets.

    ``n_both`` counts the baskets containing both items, ``n_a`` and ``n_b`` those containing each,
    and ``n_baskets`` is the total. Three optimisations avoid fully expanding large baskets:

    * Items that occur in only one basket cannot be in a repeated pair, so they are pruned.
    * Each item is skipped in the largest of its large baskets. Two items that share two baskets
      are still paired in the smaller one, and only generated pairs are then looked up in the
      skipped basket. A single very large basket therefore generates no pairs on its own.
    * The rest of a large basket is split into tiles that are shuffled to different tasks.
    """
    scratch = ScratchFolder(df.sparkSession)
    basket_items = scratch.keep(df.select("basket", "item").distinct())
    basket_sizes, metrics = scratch.keep_measured(
        basket_items.groupBy("basket").agg(count("*").alias("size")),
        n_baskets=count("*"),
    )
    with_sizes = scratch.keep(
        salted_join(basket_items, basket_sizes.filter("size > 1"), "basket", by="item")
    )
    large_basket_items = with_sizes.filter(col("size") > tile_size)
    largest_basket = F.max(struct("size", "basket")).alias("skipped")
    item_stats = scratch.keep(
        basket_items.groupBy("item")
        .agg(count("*").alias("n"))
        .filter("n > 1")
        .join(large_basket_items.groupBy("item").agg(largest_basket), "item", "left")
    )

    items_to_pair = salted_join(with_sizes, item_stats, "item", by="basket")
    items_to_pair = items_to_pair.filter(
        ~col("basket").eqNullSafe(col("skipped.basket"))
    )
    pairs = (
        _generate_tiled_pairs(items_to_pair, tile_size)
        .groupBy("item_a", "item_b", "both_skip")
        .agg(count("*").alias("n_met"))
        .filter("n_met > 1 OR both_skip")
    )
    for side in "ab":
        side_stats = item_stats.toDF(f"item_{side}", f"n_{side}", f"skipped_{side}")
        pairs = lookup(pairs, side_stats, [f"item_{side}"])

    # Only the smaller skipped basket can contain both items, since each item skips its largest.
    a_is_smaller = col("skipped_a") <= col("skipped_b")
    skipped = when(a_is_smaller, col("skipped_a")).when(~a_is_smaller, col("skipped_b"))
    other_item = when(a_is_smaller, col("item_b")).otherwise(col("item_a"))
    probes = pairs.withColumns({"basket": skipped["basket"], "item": other_item})
    n_both = col("n_met") + isnotnull("size").cast("int")
    return (
        lookup(probes, large_basket_items, ["basket", "item"], "left")
        .select("item_a", "item_b", n_both.alias("n_both"), "n_a", "n_b")
        .filter(col("n_both") > 1)
        .withColumn("n_baskets", lit(metrics["n_baskets"]))
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate the item pairs within each basket, one tile at a time.

    A basket is hashed into buckets of about ``tile_size`` items, and a tile is one pair of buckets.
    No task holds more than two buckets of a basket at a time.
    """
    n_buckets = ceil(col("size") / tile_size)
    bucket = col("part")
    other_bucket = col("partner")
    item_struct = struct("item", isnotnull("skipped").alias("skips"))
    tiles = (
        basket_items.withColumn("part", pmod(xxhash64("item"), n_buckets))
        .withColumn("partner", explode(sequence(lit(0), n_buckets - 1)))
        .withColumns(
            {"low": least(bucket, other_bucket), "high": greatest(bucket, other_bucket)}
        )
        .groupBy("basket", "low", "high")
        .agg(
            collect_list(when(bucket <= other_bucket, item_struct)).alias("lows"),
            collect_list(when(bucket >= other_bucket, item_struct)).alias("highs"),
        )
    )
    return (
        tiles.select("low", "high", "highs", inline("lows").alias("x", "x_skips"))
        .select("*", inline("highs").alias("y", "y_skips"))
        .filter("low != high OR x < y")
        .select(
            least("x", "y").alias("item_a"),
            greatest("x", "y").alias("item_b"),
            (col("x_skips") & col("y_skips")).alias("both_skip"),
        )
    )


def frequent_sets(df: DataFrame, min_baskets: int, one_in: int) -> DataFrame:
    """Return all frequent itemsets of two or more ``items``.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and has a support of at
    least ``1 / one_in``. ``n`` counts the baskets containing it, and ``n_baskets`` is the total.

    Itemsets grow by one item per iteration, using breadth-first pattern growth (Han, Pei and Yin,
    2000) on DataFrames. Each row holds a frequent ``prefix`` and the ``tail`` of a basket that may
    extend it, and identical rows are aggregated. MLlib's FPGrowth would instead build all
    projections of one item as a tree in a single task's memory. A tail holds only frequent items,
    so its length is at most ``one_in`` times the mean basket size, however large any basket is.
    """
    scratch = ScratchFolder(df.sparkSession)
    basket_items = scratch.keep(df.select("basket", "item").distinct())
    n_baskets = basket_items.select("basket").distinct().count()
    is_frequent = col("n") >= max(min_baskets, -(-n_baskets // one_in))

    frequent_items = (
        basket_items.groupBy("item").agg(count("*").alias("n")).filter(is_frequent)
    )
    # Sort rare items first, so the longest tails belong to the prefixes with the fewest baskets.
    tails = (
        salted_join(basket_items, frequent_items, "item", by="basket")
        .groupBy("basket")
        .agg(sort_array(collect_list(struct("n", "item")))["item"].alias("tail"))
    )
    projections = tails.select(
        F.slice("tail", 1, 0).alias("prefix"), "tail", lit(1).alias("n")
    )

    levels = []
    while True:
        projections = scratch.keep(_extend_projections(projections))
        candidates = projections.withColumn("item", explode("tail")).groupBy(
            "prefix", "item"
        )
        frequent = candidates.agg(F.sum("n").alias("n")).filter(is_frequent)
        level, metrics = scratch.keep_measured(
            frequent.groupBy("prefix").agg(
                collect_list(struct("item", "n")).alias("next")
            ),
            widest=F.max(size("next")),
        )
        levels.append(level)
        if (metrics["widest"] or 0) < 2:
            break
        extensible = lookup(projections, level.filter(size("next") > 1), ["prefix"])
        projections = extensible.withColumn(
            "tail", array_intersect("tail", "next.item")
        )

    itemsets = union_all(levels).select("prefix", inline("next"))
    return itemsets.select(
        sort_array(_extended_prefix()).alias("items"),
        "n",
        lit(n_baskets).alias("n_baskets"),
    )


def _extend_projections(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last; later items become the new tail."""
    tail_length = size("tail")
    extensions = posexplode(F.slice("tail", 1, tail_length - 1)).alias("index", "item")
    new_tail = F.slice("tail", col("index") + 2, tail_length)
    return (
        projections.filter(tail_length > 1)
        .select("prefix", "tail", "n", extensions)
        .groupBy(_extended_prefix().alias("prefix"), new_tail.alias("tail"))
        .agg(F.sum("n").alias("n"))
    )


def _extended_prefix() -> Column:
    return concat("prefix", array("item"))
