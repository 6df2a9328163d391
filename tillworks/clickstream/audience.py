"""Distinct active user counts over daily, weekly and rolling windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from tillworks.feeds import FeedTables
from tillworks.functions.sketches import distinct_estimate, distinct_sketch
from tillworks.operators.frames import build_date_spine, with_labels, union_all


def rolling_active_users(
    logins: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact active users per trailing window, and new users, for each calendar day.

    An active day counts its user only in windows that exclude the user's previous active day.
    Those windows depend only on the gap between the two days, so users are pre-aggregated by day
    and gap, and only that small result is exploded over the following days.
    """
    day = col("activity_day")
    previous_day = col("previous")
    activity = logins.select(
        "user_id", col("login_time").cast("date").alias("activity_day")
    )
    gap_counts = (
        activity.dropna()
        .distinct()
        .withColumn(
            "previous", lag(day).over(Window.partitionBy("user_id").orderBy(day))
        )
        .groupBy(
            day,
            least(datediff(day, previous_day), lit(max(window_sizes))).alias("pause"),
        )
        .agg(
            count("*").alias("users"),
            count_if(previous_day.isNull()).alias("new_users"),
        )
    )
    # A first visit has a null gap. ``least`` skips nulls, so it gets the largest window size.
    offset = col("later")
    active_user_aggs = (
        F.sum(when(offset.between(size - col("pause"), size - 1), col("users"))).alias(
            f"active_{size}d"
        )
        for size in window_sizes
    )
    counts = (
        gap_counts.withColumn(
            "later", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
        )
        .groupBy(date_add(day, offset).alias("activity_day"))
        .agg(
            *active_user_aggs,
            F.sum(when(offset == 0, col("new_users"))).alias("first_seen"),
        )
    )
    return (
        build_date_spine(activity.dropna(), "activity_day")
        .join(counts, "activity_day", "left")
        .fillna(0)
    )


def daily_user_sketches(feeds: FeedTables) -> DataFrame:
    """Count records with a user ID and build a fixed-size user sketch per feed and ``ds``."""
    records = union_all(
        with_labels(df.select("ds", "user_id").dropna(), feed=feed.name)
        for feed, df in feeds.items()
    )
    return records.groupBy("feed", "ds").agg(
        count("*").alias("n_records"), distinct_sketch("user_id").alias("users")
    )


def weekly_users(daily_sketches: DataFrame) -> DataFrame:
    """Merge `daily_user_sketches` by week (Monday start), per feed and across feeds (``any``)."""
    return (
        daily_sketches.withColumn("feed", explode(array("feed", lit("any"))))
        .groupBy(date_sub("ds", weekday("ds")).alias("week_start"), "feed")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.size(collect_set("ds")).alias("n_days"),
            distinct_estimate("users").alias("approx_users"),
        )
    )
