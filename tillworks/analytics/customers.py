"""Customer analytics: retention, purchase history, RFM scoring and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    asc,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    product,
    rint,
    trunc,
    when,
    year,
)

from tillworks.analytics.sales import filter_dated_orders
from tillworks.functions.columns import coalesce_zero
from tillworks.functions.conversions import fold_text
from tillworks.functions.money import to_cents, rounded_money_sum
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import salted_join
from tillworks.operators.ranking import top_per_group
from tillworks.operators.running import (
    BLOCK,
    with_range_blocks,
    with_preceding_aggregates,
)
from tillworks.sources.scratch import materialize

N_RFM_BUCKETS = 5


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute customer retention and revenue by first-order month and month offset.

    Both windows have at most one row per month in each partition, regardless of order volume.
    """
    month = col("month")
    cohort = col("cohort_month")
    month_offset = (year(month) - year(cohort)) * 12 + F.month(month) - F.month(cohort)
    cohort_activity = (
        filter_dated_orders(orders)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum(to_cents("order_amount")).alias("cents"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(cohort, month_offset.alias("month_offset"))
        .agg(
            count("*").alias("active_customers"),
            (F.sum("cents") / 100).alias("revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return cohort_activity.select(
        cohort,
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def revenue_bridge(orders: DataFrame, day: date) -> DataFrame:
    """Break down month-over-month revenue change by customer segment, for orders before ``day``.

    ``revenue`` equals ``previous_revenue`` plus gains from ``new``, ``returned`` and ``growing``
    customers, minus losses from ``shrinking`` and ``lapsed`` customers.
    """
    current = col("now")
    previous = col("before")
    cents = to_cents("order_amount")
    month = col("month")
    months_ago = col("months_ago")
    per_customer = (
        orders.filter(col("order_date") < day)
        .withColumn("months_ago", explode(lit([0, 1])))
        .groupBy(
            "customer_id",
            add_months(trunc("order_date", "month"), months_ago).alias("month"),
        )
        .agg(
            F.sum(when(months_ago == 0, cents)).alias("now"),
            F.sum(when(months_ago == 1, cents)).alias("before"),
        )
        .withColumn(
            "is_new", month == F.min(month).over(Window.partitionBy("customer_id"))
        )
    )
    components = {
        "previous_revenue": previous,
        "new": when(col("is_new"), current),
        "returned": when(~col("is_new") & previous.isNull(), current),
        "growing": when(current > previous, current - previous),
        "shrinking": when(current < previous, previous - current),
        "lapsed": when(current.isNull(), previous),
        "revenue": current,
    }
    totals = (
        coalesce_zero(F.sum(expr) / 100).alias(name)
        for name, expr in components.items()
    )
    return per_customer.filter(month < day).groupBy(month).agg(*totals)


def second_order_curve(orders: DataFrame, day: date) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by ``days`` since the first order.

    Uses the Kaplan-Meier estimator (1958). Customers without a second distinct order date before
    ``day`` are right-censored, so recent customers do not bias the curve downward.
    """
    order_days = orders.filter(col("order_date") < day).select(
        "customer_id", "order_date"
    )
    first_two_days = top_per_group(
        order_days.distinct(), ["customer_id"], [asc("order_date")], 2
    )
    has_repeat = count("*") == 2
    observation_end = when(has_repeat, F.max("order_date")).otherwise(lit(day))
    durations = first_two_days.groupBy("customer_id").agg(
        datediff(observation_end, F.min("order_date")).alias("days"),
        has_repeat.alias("came_back"),
    )
    # The unpartitioned windows below see one row per duration, so at most one per calendar day.
    counts = durations.groupBy("days").agg(
        count_if("came_back").alias("n_came_back"),
        count_if(~col("came_back")).alias("n_not_yet"),
    )
    at_risk_window = Window.orderBy(desc("days"))
    n_at_risk = F.sum(col("n_came_back") + col("n_not_yet")).over(at_risk_window)
    survival = product(1 - col("n_came_back") / col("n_watched"))
    return counts.withColumn("n_watched", n_at_risk).withColumn(
        "share_back", 1 - survival.over(Window.orderBy("days"))
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's dated orders, adding days since the prior order and cumulative spend.

    To handle skew, a high-volume customer's orders are spread across many range blocks and tasks.
    """
    sort_cols = ["order_date", "order_id"]
    cents = to_cents("order_amount")
    history = filter_dated_orders(orders).select(
        "customer_id", *sort_cols, "order_amount"
    )
    running_totals = with_preceding_aggregates(
        with_range_blocks(history, ["customer_id", *sort_cols]),
        ["customer_id"],
        sort_cols,
        sums={"n_before": lit(1), "cents_before": cents},
        lasts={"previous_date": col("order_date")},
    )
    return running_totals.select(
        "order_id",
        "customer_id",
        "order_date",
        (col("n_before") + 1).alias("order_no"),
        datediff("order_date", "previous_date").alias("days_since_previous"),
        ((col("cents_before") + cents) / 100).alias("spend_to_date"),
    )


def rfm_measures(orders: DataFrame, day: date) -> DataFrame:
    """Compute recency, frequency and monetary value per customer from orders before ``day``."""
    return (
        orders.filter(col("order_date") < day)
        .groupBy("customer_id")
        .agg(
            datediff(lit(day), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            rounded_money_sum("order_amount").alias("monetary"),
        )
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Score the `rfm_measures` from 1 to 5 by the share of customers with a strictly worse value.

    To avoid ranking every customer, exact score thresholds are computed from the counts of
    distinct values, and each customer is compared against those few thresholds.
    """
    customers = materialize(measures)
    score_inputs = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    value = col("value")
    values = customers.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "measure", "value"
    )
    counts = (
        values.groupBy("measure", value).count().withColumn(BLOCK, _log_bucket(value))
    )
    running_counts = with_preceding_aggregates(
        counts, ["measure"], ["value"], sums={"n_worse": col("count")}
    )
    score = 1 + F.expr(f"{N_RFM_BUCKETS} * n_worse DIV {max(customers.count(), 1)}")
    thresholds = (
        running_counts.groupBy("measure", score.alias("score"))
        .agg(F.min(value))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        candidates = [
            when(score_inputs[name] >= cutoff, n)
            for name, n, cutoff in thresholds
            if name == measure
        ]
        return array_max(array(lit(1), *candidates))

    return customers.withColumns(
        {measure: compute_score(measure) for measure in score_inputs}
    )


def _log_bucket(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale bucket index, with buckets about 1% wide."""
    return rint(asinh(value) * 100)


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Group customer IDs that are linked by a shared email, directly or transitively.

    ``accounts`` holds every raw version of every customer. Each ID is linked only to the lowest ID
    with the same email, so the edge count is linear in the number of accounts, not quadratic.
    """
    accounts = accounts.filter(isnotnull("customer_id"))
    emails = accounts.select("customer_id", fold_text(col("email")).alias("email"))
    emails = materialize(emails.filter(col("email").contains("@")).distinct())
    shared_emails = (
        emails.groupBy("email")
        .agg(F.min("customer_id").alias("dst"), F.max("customer_id").alias("highest"))
        .filter(col("dst") != col("highest"))
    )
    edges = salted_join(emails, shared_emails, "email", by="customer_id")
    components = materialize(
        connected_components(edges.select(col("customer_id").alias("src"), "dst"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("n")
    )
    members = salted_join(components, groups, "component", by="node")
    all_nodes = accounts.select(col("customer_id").alias("node")).distinct()
    return all_nodes.join(members, "node", "left").select(
        col("node").alias("customer_id"),
        coalesce("lowest", "node").alias("group_id"),
        coalesce("n", lit(1)).alias("group_size"),
    )
