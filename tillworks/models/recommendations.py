"""Product recommendations based on consecutive purchases.

The model is a set of association rules mined from adjacent products in each customer's purchase
history. A product's score for a customer is its share of all purchases, plus the weighted
confidence of every rule that leads to it from a product the customer has bought.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    ceil,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    nth_value,
    pmod,
    sqrt,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.operators.frames import explode_range
from tillworks.operators.joins import lookup, salted_join
from tillworks.operators.ranking import top_per_group
from tillworks.operators.running import with_range_blocks, with_preceding_aggregates
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize

# Weight of rule confidence relative to popularity.
RULE_WEIGHT = 3
# Smoothing term added to a product's neighbour count when computing rule confidence.
SHRINKAGE = 30
# Standard deviations by which a pair's count must exceed the count expected from popularity alone.
SIGNIFICANCE = 2
# A customer's candidates are hashed into one bucket per this many purchased products.
# Each bucket is ranked in a single task.
OWNED_PER_HEAT = 1000

# Ties between products first ordered on the same day are broken by a per-customer hash.
_HISTORY_ORDER = ["first_day", "lot", "product_id"]
_RULE_KEY = ["product_id", "bar"]


def recommend(
    orders: DataFrame, k: int = 10, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Return the top ``k`` products for each customer, among those ordered only by others.

    The result is the top ``k`` of the whole catalog, although few products are scored. A product
    with no matching rule is scored by popularity alone, so for a customer who has bought ``n``
    products, the top ``k`` by that measure are among the ``n + k`` most popular.

    A best seller's buyers and weak rules both grow with the data, so they are never fully joined.
    A rule is weak for a customer if rules of its confidence could not raise the target product to
    the customer's score threshold (``bar``), even if one applied to every product they bought.
    Strong rules select the candidates, and weak rules are looked up only for those candidates.
    All scores are exact.
    """
    purchases = _build_purchase_history(orders)
    products = _compute_popularity(purchases)
    customers = _build_customer_profiles(purchases, products, k)
    purchased = purchases.select("customer_id", "product_id", "n_orders")
    histories = materialize(
        salted_join(purchased, customers, "customer_id", by="product_id")
    )

    rule_keys = histories.select(*_RULE_KEY).distinct()
    rules = materialize(
        lookup(
            _mine_rules(purchases, products, significance), rule_keys, ["product_id"]
        )
    )
    is_weak = col("share") + RULE_WEIGHT * col("confidence") < col("bar")

    popularity_ranks = explode_range(
        customers, lit(0), col("n_owned") + (k - 1), "place"
    )
    popular = salted_join(popularity_ranks, products, "place", by="customer_id")
    candidates = _generate_candidates(histories, popular, rules.filter(~is_weak), k)
    scored = (
        candidates.select("customer_id", "product_id", "score")
        .unionByName(_score_weak_rules(histories, candidates, rules.filter(is_weak)))
        .groupBy("customer_id", "product_id")
        .agg(F.sum("score").alias("score"))
    )
    recommendations = top_per_group(
        scored, ["customer_id"], [desc("score"), asc("product_id")], k
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _build_customer_profiles(
    purchases: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Compute each customer's ``n_owned``, ``all_orders`` and score threshold (``bar``).

    The threshold is a lower bound on the customer's top ``k`` scores. It is rounded down to a power
    of two, so that a product's buyers have only a few distinct thresholds.
    """
    customers = purchases.groupBy("customer_id").agg(
        count("*").alias("n_owned"),
        F.sum("n_orders").alias("all_orders"),
        (count("*") + (k - 1)).alias("place"),
    )
    thresholds = products.select(
        "place", F.pow(2.0, ceil(log2("share") - 1.001)).alias("bar")
    )
    return materialize(
        lookup(customers, thresholds, ["place"], "left")
        .fillna(0, ["bar"])
        .drop("place")
    )


def _generate_candidates(
    histories: DataFrame, popular: DataFrame, rules: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top-``k`` candidates, scored by popularity and the given rules.

    Weak rules add less than the threshold (``bar``), so a product that trails ``k`` others by more
    than that is pruned.
    """

    def bucket_candidates(
        df: DataFrame, product_col: str, *extra_cols: Column | str
    ) -> DataFrame:
        bucket = pmod(F.hash(product_col), ceil(col("n_owned") / OWNED_PER_HEAT)).alias(
            "heat"
        )
        return df.select(
            "customer_id",
            bucket,
            "bar",
            col(product_col).alias("product_id"),
            *extra_cols
        )

    bucket_keys = ["customer_id", "heat"]
    share = F.max("share")
    scored = (
        bucket_candidates(
            lookup(histories, rules, _RULE_KEY),
            "next",
            "share",
            _rule_score().alias("boost"),
        )
        .unionByName(
            bucket_candidates(popular, "product_id", "share"), allowMissingColumns=True
        )
        .unionByName(
            bucket_candidates(histories, "product_id", lit(True).alias("is_owned")),
            allowMissingColumns=True,
        )
        .repartition(shuffle_partitions(histories.sparkSession), *bucket_keys)
        .groupBy(*bucket_keys, "bar", "product_id")
        .agg(
            share.alias("share"),
            (share + coalesce_zero(F.sum("boost"))).alias("score"),
            F.max("is_owned").alias("is_owned"),
        )
        .filter(isnull("is_owned"))
    )
    kth_score = nth_value("score", max(k, 1)).over(
        Window.partitionBy(*bucket_keys)
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = scored.withColumn(
        "gap", coalesce_zero(kth_score - col("score"))
    ).filter("gap <= bar")
    return materialize(
        candidates.select("customer_id", "product_id", "bar", "share", "score")
    )


def _score_weak_rules(
    histories: DataFrame, candidates: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the ``score`` that each weak rule contributes to a candidate."""
    sources = lookup(
        histories, rules.select(*_RULE_KEY).distinct(), _RULE_KEY, "left_semi"
    )
    targets = candidates.filter("share < bar").select("customer_id", "product_id")
    pairs = lookup(
        sources, targets.withColumnRenamed("product_id", "next"), ["customer_id"]
    )
    return lookup(pairs, rules, [*_RULE_KEY, "next"]).select(
        "customer_id", col("next").alias("product_id"), _rule_score().alias("score")
    )


def _rule_score() -> Column:
    """Weight a rule by its product's share of the customer's orders, damped for short histories."""
    return RULE_WEIGHT * col("confidence") * col("n_orders") / (col("all_orders") + 2)


def _build_purchase_history(orders: DataFrame) -> DataFrame:
    """Materialize one row per customer and product, range-partitioned in purchase history order."""
    purchases = orders.groupBy("customer_id", "product_id").agg(
        count("*").alias("n_orders"),
        F.min("order_date").alias("first_day"),
        F.hash("customer_id", "product_id").alias("lot"),
    )
    return with_range_blocks(purchases, ["customer_id", *_HISTORY_ORDER])


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's buyer count, ``share`` of purchases and 0-based rank (``place``)."""
    order_by = ["rarity", "product_id"]
    n_buyers = col("n_buyers")
    products = purchases.groupBy("product_id").agg(count("*").alias("n_buyers"))
    blocks = with_range_blocks(products.withColumn("rarity", -n_buyers), order_by)
    ranked = with_preceding_aggregates(blocks, [], order_by, sums={"place": lit(1)})
    share = (n_buyers / blocks.agg(F.sum(n_buyers)).scalar()).alias("share")
    return materialize(ranked.select("product_id", n_buyers, share, "place"))


def _mine_rules(
    purchases: DataFrame, products: DataFrame, significance: float
) -> DataFrame:
    """Mine ``product_id -> next`` rules, with their confidence and the purchase share of ``next``.

    Only adjacent products in a history are paired, so there are fewer pairs than purchases. A
    single occurrence is not evidence, so every count is discounted by one. Pairs no more frequent
    than chance are dropped too, as they would double-count the popularity already in every score.
    """
    product = col("product_id")
    transitions = with_preceding_aggregates(
        purchases, ["customer_id"], _HISTORY_ORDER, lasts={"previous": product}
    )
    symmetric_pairs = arrays_zip(array(product, "previous"), array("previous", product))
    pairs = (
        transitions.filter(isnotnull("previous"))
        .select(inline(symmetric_pairs).alias("product_id", "next"))
        .groupBy(product, "next")
        .agg((count("*") - 1).alias("evidence"))
        .filter("evidence > 0")
    )
    with_buyer_counts = lookup(
        pairs, products.select(product, "n_buyers"), ["product_id"]
    )
    rules = lookup(
        with_buyer_counts, products.select(product.alias("next"), "share"), ["next"]
    )
    evidence = col("evidence")
    n_neighbours = 2 * col("n_buyers")
    expected_count = n_neighbours * col("share")
    significant_rules = rules.filter(
        evidence > expected_count + significance * sqrt(expected_count)
    )
    confidence = (evidence / (n_neighbours + SHRINKAGE)).alias("confidence")
    return materialize(significant_rules.select(product, "next", confidence, "share"))
