"""Product analytics: sales rankings, market basket analysis and view engagement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    isnan,
    lit,
    size,
    struct,
    trunc,
    try_divide,
    when,
)

from tillworks.analytics.sales import filter_dated_orders
from tillworks.functions.columns import coalesce_zero
from tillworks.functions.money import to_cents, money_sum, round_to_cents
from tillworks.operators.baskets import frequent_sets, find_frequent_pairs
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_per_group
from tillworks.operators.running import with_range_blocks, with_preceding_aggregates
from tillworks.operators.skew import frequent_items

# A product gets the first class whose threshold exceeds the revenue share (%) ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def best_sellers(orders: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue per month and category, with their revenue share."""
    group_cols = ["order_month", "category"]
    sales = (
        filter_dated_orders(orders)
        .groupBy(
            trunc("order_date", "month").alias("order_month"), "category", "product_id"
        )
        .agg(F.sum(to_cents("order_amount")).alias("cents"))
    )
    totals = sales.groupBy(*group_cols).agg((F.sum("cents") / 100).alias("total"))
    product_revenue = sales.withColumn("revenue", round_to_cents(col("cents") / 100))
    top_k = top_per_group(
        product_revenue, group_cols, [desc("revenue"), asc("product_id")], k
    )
    share = try_divide("revenue", "total").alias("revenue_share")
    return lookup(top_k, totals, group_cols).select(
        *group_cols, "position", "product_id", "revenue", share
    )


def classify_abc(performance: DataFrame) -> DataFrame:
    """Rank the gold product table by revenue and assign ABC classes by cumulative share."""
    sales = performance.select(
        "product_id", round_to_cents("total_revenue").alias("revenue")
    )
    sort_cols = ["descending", "product_id"]
    revenue_desc = struct(~isnan("revenue"), -col("revenue"))
    blocks = with_range_blocks(sales.withColumn("descending", revenue_desc), sort_cols)
    cents = to_cents("revenue")
    preceding_cents = col("cents_ahead")
    total_cents = col("whole")
    ranked = with_preceding_aggregates(
        blocks, [], sort_cols, sums={"n_ahead": lit(1), "cents_ahead": cents}
    )
    classes = (
        when(preceding_cents * 100 < total_cents * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return ranked.withColumn("whole", blocks.agg(F.sum(cents)).scalar()).select(
        "product_id",
        "revenue",
        (col("n_ahead") + 1).alias("position"),
        try_divide(preceding_cents + cents, total_cents).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def find_co_purchased_pairs(orders: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, keyed by customer and order date."""
    basket = struct("customer_id", "order_date").alias("basket")
    pairs = find_frequent_pairs(
        filter_dated_orders(orders).select(basket, col("product_id").alias("item"))
    )
    confidence = col("n_both") / col("n_a")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "n_both",
        "n_a",
        "n_b",
        confidence.alias("confidence"),
        (confidence * col("n_baskets") / col("n_b")).alias("lift"),
    )


def find_frequent_itemsets(
    orders: DataFrame, min_customers: int = 10, support_divisor: int = 500
) -> DataFrame:
    """Find itemsets ordered by at least ``min_customers``, with support >= ``1 / support_divisor``."""
    purchases = orders.select("customer_id", "product_id").toDF("basket", "item")
    return frequent_sets(purchases, min_customers, support_divisor).select(
        concat_ws(",", col("items").cast("array<string>")).alias("product_ids"),
        size("items").alias("set_size"),
        col("n").alias("n_customers"),
        try_divide("n", "n_baskets").alias("support"),
    )


def interest_vs_sales(
    products: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare each product's engagement with its sales over the date range of ``views``."""
    engagement = views.groupBy("product_id").agg(
        count("*").alias("n_views"),
        count_distinct("user_id").alias("n_viewers"),
        count_if("added_to_cart").alias("n_carts"),
        count_if("added_to_wishlist").alias("n_wishlists"),
    )
    start_date, end_date = (
        views.agg(agg_fn("ds")).scalar() for agg_fn in (F.min, F.max)
    )
    sales = (
        orders.filter(col("order_date").between(start_date, end_date))
        .groupBy("product_id")
        .agg(count("*").alias("n_orders"), money_sum("order_amount").alias("revenue"))
    )
    measures = engagement.columns[1:] + sales.columns[1:]
    return (
        products.join(engagement, "product_id", "left")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "category",
            *(coalesce_zero(name).alias(name) for name in measures)
        )
        .withColumn("orders_per_view", try_divide("n_orders", "n_views"))
    )


def find_frequently_viewed_products(
    views: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find products with at least ``min_share`` of all views, in one pass with bounded memory.

    The frequent-items sketch is sized to keep the estimation error below 10% of ``min_share``.
    The reporting threshold is lowered to 90% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.9 * min_share
    max_error = 0.1 * min_share
    max_results = int(1 / (threshold - max_error)) + 1
    max_tracked = int(4 / max_error)
    product_id = col("product_id")
    return (
        frequent_items(
            views.filter(product_id.isNotNull()), product_id, max_results, max_tracked
        )
        .toDF("product_id", "approx_views", "total_views")
        .filter(col("approx_views") >= threshold * col("total_views"))
    )
