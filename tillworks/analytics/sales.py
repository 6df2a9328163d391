"""Revenue aggregations by time, category and region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    substring_index,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tillworks.functions.money import to_cents, money_sum, round_to_cents
from tillworks.functions.sketches import distinct_estimate, distinct_sketch

REGION_COLUMNS = ("country", "state", "city")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``order_date``."""
    return orders.filter(isnotnull("order_date"))


def sales_trend(orders: DataFrame) -> DataFrame:
    """Return daily category revenue with 7-day average, month to date and week-over-week ratio.

    Orders are pre-aggregated by day, so each window has one row per day for any category size.
    """
    day = col("order_day")
    daily = filter_dated_orders(orders).groupBy(
        "category", col("order_date").alias("order_day")
    )
    date_window = Window.partitionBy("category").orderBy(unix_date(day))
    month_window = Window.partitionBy("category", trunc(day, "month")).orderBy(day)
    total_cents = F.sum("cents")
    return daily.agg(F.sum(to_cents("order_amount")).alias("cents")).select(
        "category",
        day,
        (col("cents") / 100).alias("revenue"),
        (total_cents.over(date_window.rangeBetween(-6, 0)) / 100 / 7).alias(
            "average_7d"
        ),
        (total_cents.over(month_window) / 100).alias("month_to_date"),
        try_divide("cents", total_cents.over(date_window.rangeBetween(-7, -7))).alias(
            "week_ratio"
        ),
    )


def margin_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue, cost of goods and margin by subcategory, category and grand total.

    ``orders`` must include the product columns ``category``, ``subcategory`` and ``cost``.
    """
    rollup_columns = ("category", "subcategory")
    totals = orders.rollup(*rollup_columns).agg(
        _rollup_level(rollup_columns).alias("level"),
        count("*").alias("total_orders"),
        money_sum("order_amount").alias("revenue"),
        _cost_of_goods().alias("cost_of_goods"),
    )
    return (
        totals.select("level", *totals.drop("level").columns)
        .filter(col("total_orders") > 0)
        .withColumn("margin", round_to_cents(col("revenue") - col("cost_of_goods")))
        .withColumn("margin_rate", try_divide("margin", "revenue"))
    )


def discount_effect(orders: DataFrame, bucket_width: int = 5) -> DataFrame:
    """Aggregate order size, revenue and margin by category and discount bucket.

    Discounts are rounded to the nearest ``bucket_width`` percent. A discount that is null or
    outside [0, 1] gets a null ``discount_percent``. ``item_lift`` is items per order relative to
    the category's undiscounted orders.
    ``orders`` must include the product columns ``category`` and ``cost``.
    """
    discount = col("discount")
    n_orders = count("*")
    percent = when(
        discount.between(0, 1),
        floor(discount * 100 / bucket_width + 0.5) * bucket_width,
    )
    revenue = money_sum("order_amount")
    buckets = orders.groupBy(
        "category", percent.cast("int").alias("discount_percent")
    ).agg(
        n_orders.alias("total_orders"),
        revenue.alias("revenue"),
        avg("quantity").alias("items_per_order"),
        ((revenue - _cost_of_goods()) / n_orders).alias("margin_per_order"),
    )
    baseline = F.max(when(col("discount_percent") == 0, col("items_per_order")))
    category_window = Window.partitionBy("category")
    return buckets.withColumn(
        "item_lift", col("items_per_order") / baseline.over(category_window)
    )


def _cost_of_goods() -> Column:
    return F.sum(col("quantity") * to_cents("cost")) / 100


def region_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, customers, products and revenue by city, state, country and grand total.

    ``orders`` must include the customer's `REGION_COLUMNS`. Orders are pre-aggregated per customer
    and per city and product before the rollup expands the rows. Each customer belongs to a single
    region, so only products need a distinct count.
    """
    customer_keys = (*REGION_COLUMNS, "customer_id")
    product_keys = (*REGION_COLUMNS, "product_id")
    pre_aggregated = orders.groupingSets(
        [customer_keys, product_keys], *customer_keys, "product_id"
    ).agg(count("*").alias("n_orders"), F.sum(to_cents("order_amount")).alias("cents"))
    is_customer_row = isnotnull("customer_id")
    totals = pre_aggregated.rollup(*REGION_COLUMNS).agg(
        _rollup_level(REGION_COLUMNS).alias("level"),
        F.sum(when(is_customer_row, col("n_orders"))).alias("total_orders"),
        count("customer_id").alias("total_customers"),
        count_distinct("product_id").alias("total_products"),
        (F.sum(when(is_customer_row, col("cents"))) / 100).alias("total_revenue"),
    )
    return totals.select("level", *totals.drop("level").columns).filter(
        col("total_orders") > 0
    )


def _rollup_level(columns: tuple[str, ...]) -> Column:
    """Return the name of a rollup row's finest grouping column, or ``total`` if it has none."""
    levels = (when(grouping(name) == 0, name) for name in reversed(columns))
    return coalesce(*levels, lit("total"))


def monthly_kpi(orders: DataFrame) -> DataFrame:
    """Return order, revenue, customer and product KPIs per month and overall (``all``).

    Orders and revenue are exact; distinct customer and product counts are approximate. Monthly
    sketches are merged for the overall counts, so orders are scanned once and no IDs are shuffled.
    """
    month = trunc("order_date", "month").alias("month")
    monthly = orders.groupBy(month).agg(
        count("*").alias("n_orders"),
        F.sum(to_cents("order_amount")).alias("cents"),
        distinct_sketch("customer_id").alias("customers"),
        distinct_sketch("product_id").alias("products"),
    )
    period = coalesce(
        substring_index(col("month").cast("string"), "-", 2), lit("undated")
    )
    return (
        monthly.withColumn("period", explode(array(period, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("n_orders").alias("total_orders"),
            (F.sum("cents") / 100).alias("total_revenue"),
            distinct_estimate("customers").alias("approx_customers"),
            distinct_estimate("products").alias("approx_products"),
        )
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return the min, max and approximate median, p90 and p99 order value per category.

    Each estimate is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "order_amount", list(probabilities.values()), accuracy
    )
    return orders.groupBy("category").agg(
        count("*").alias("n_orders"),
        F.min("order_amount").alias("min_amount"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max("order_amount").alias("max_amount"),
    )
