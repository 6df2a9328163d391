"""Maintain daily sales incrementally from changed orders, without a full recompute.

A changed order is retracted from its old day and added to its new one. Retractions must be exact,
so amounts below `OVERSIZED_AMOUNT_THRESHOLD` are summed as decimals. The rare oversized amounts,
including ``NaN`` and ``Infinity``, are flagged in storage so that a scan can skip all other rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, try_divide, when

from tillworks.entities import ORDERS
from tillworks.functions.columns import coalesce_zero
from tillworks.operators.merging import REPLACED
from tillworks.retail.silver import MISSING_PARENT, Dimensions

OVERSIZED_AMOUNT_THRESHOLD = 1e15
FLAG_COLUMNS = ("counts", "outsized")


def with_flags(
    orders: DataFrame, dimensions: Dimensions, like: DataFrame | None = None
) -> DataFrame:
    """Add the ``counts`` (valid sale) and ``outsized`` (oversized amount) flags to each order."""
    flags = {
        "counts": ORDERS.is_valid() & isnull(MISSING_PARENT),
        "outsized": col("order_amount") >= OVERSIZED_AMOUNT_THRESHOLD,
    }
    checked_orders = dimensions.check(orders, like=like, product_columns=())
    return checked_orders.withColumns(flags).drop(MISSING_PARENT)


def compute_deltas(changes: DataFrame) -> DataFrame:
    """Return positive deltas for flagged orders and negative ones for the versions they replace."""
    additions = _signed_measures(changes, 1)
    if REPLACED not in changes.columns:
        return additions
    return additions.unionByName(_signed_measures(changes.select(f"{REPLACED}.*"), -1))


def select_oversized_amounts(orders: DataFrame) -> DataFrame:
    """Select ``order_day`` and ``order_amount`` of valid sales too large for `compute_deltas`."""
    return orders.filter("counts AND outsized").select(_order_day(), "order_amount")


def apply_deltas(
    deltas: DataFrame, daily_totals: DataFrame | None, oversized_amounts: DataFrame
) -> DataFrame:
    """Apply deltas to the daily totals and drop days with no remaining orders.

    ``exact_revenue`` holds the running decimal sum.
    """
    if daily_totals is not None:
        deltas = deltas.unionByName(daily_totals.select(*deltas.columns))
    n_orders = F.sum("total_orders")
    exact_revenue = F.sum("exact_revenue")
    revenue = exact_revenue.cast("double") + coalesce_zero(F.sum("order_amount"))
    return (
        deltas.unionByName(oversized_amounts, allowMissingColumns=True)
        .groupBy("order_day")
        .agg(
            n_orders.alias("total_orders"),
            F.sum("total_items").alias("total_items"),
            revenue.alias("total_revenue"),
            try_divide(revenue, n_orders).alias("average_order_value"),
            exact_revenue.alias("exact_revenue"),
        )
        .filter(col("total_orders") > 0)
    )


def _signed_measures(orders: DataFrame, sign: int) -> DataFrame:
    amount = col("order_amount")
    exact_revenue = (
        when(amount < OVERSIZED_AMOUNT_THRESHOLD, sign * amount)
        .otherwise(0)
        .cast("decimal(38, 12)")
    )
    return orders.filter("counts").select(
        _order_day(),
        lit(sign).alias("total_orders"),
        (sign * col("quantity")).alias("total_items"),
        exact_revenue.alias("exact_revenue"),
    )


def _order_day() -> Column:
    return col("order_date").alias("order_day")
