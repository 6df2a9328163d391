"""Short-term forecasting of daily orders per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    lit,
    sequence,
    sort_array,
    weekday,
    when,
)

from tillworks.analytics.sales import filter_dated_orders
from tillworks.functions.columns import coalesce_zero
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

LEVEL_WEEKS = 5
PROFILE_WEEKS = 52


def forecast_orders(orders: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual daily orders per category for ``days`` days from ``start``.

    The forecast is the category's weekly level times the weekday's share of weekly orders. The
    level is the median of the last `LEVEL_WEEKS` weeks, so it is robust to promotional spikes.
    Weekday shares are pooled across categories, so sparse ones also get a reliable profile.
    """
    day = col("order_day")
    daily_counts = materialize(
        filter_dated_orders(orders)
        .groupBy("category", col("order_date").alias("order_day"))
        .agg(count("*").alias("n"))
    )
    history = daily_counts.filter(day < start)
    weeks_ago = floor((datediff(lit(start), day) - 1) / 7)

    def count_orders(condition):
        return coalesce_zero(F.sum(when(condition, col("n"))))

    weekly = array(*(count_orders(weeks_ago == week) for week in range(LEVEL_WEEKS)))
    levels = history.groupBy("category").agg(
        sort_array(weekly)[LEVEL_WEEKS // 2].alias("level")
    )
    # Add-one smoothing keeps the weekday shares defined when there is no recent history.
    smoothed_total = coalesce_zero(F.sum("n")) + 7
    shares = array(
        *((count_orders(weekday(day) == n) + 1) / smoothed_total for n in range(7))
    )
    profile = history.filter(weeks_ago < PROFILE_WEEKS).agg(shares).scalar()

    horizon = sequence(lit(start), lit(start + timedelta(days=days - 1)))
    forecast_grid = levels.withColumn("order_day", explode(horizon))
    return lookup(
        forecast_grid, daily_counts, ["category", "order_day"], "left"
    ).select(
        "category",
        day,
        coalesce_zero("n").alias("actual_orders"),
        (col("level") * get(profile, weekday(day))).alias("forecast_orders"),
    )
