"""Site traffic analysis: session concurrency and bot detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    stack,
    struct,
    when,
)

from tillworks.feeds import FeedTables
from tillworks.functions.times import HOUR, seconds_interval, time_bucket_start
from tillworks.operators.frames import explode_range, union_all
from tillworks.operators.running import BLOCK, with_preceding_aggregates


def hourly_peaks(logins: DataFrame) -> DataFrame:
    """Return login count, peak concurrency and peak time per hour with a login or open session.

    Every login with a timestamp is counted. A positive ``session_duration`` opens a session for
    that many seconds, starting at the login time truncated to the second. A sweep line avoids
    pairwise comparisons: each session emits +1 at its start and -1 at its end, and the running
    total gives the number of open sessions.
    """
    start = time_bucket_start(col("login_time"), 1)
    end = start + greatest("session_duration", lit(0)) * seconds_interval(1)
    sessions = logins.filter(start.isNotNull())
    deltas = sessions.select(
        stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "step")
    )

    # Emit a zero delta to sample concurrency at each hour boundary that a session reaches.
    first_hour = col("first_hour")
    by_hour = sessions.groupBy(time_bucket_start(start, HOUR).alias("first_hour"))
    latest_ends = by_hour.agg(F.max(end).alias("end"))
    n_hours = floor((col("end") - first_hour).cast("bigint") / HOUR)
    hour_boundaries = explode_range(latest_ends, lit(1), n_hours, "hours").select(
        first_hour + col("hours") * seconds_interval(HOUR), lit(0)
    )
    net_deltas = (
        deltas.union(hour_boundaries)
        .groupBy("at")
        .agg(
            F.sum("step").alias("change"), count_if(col("step") == 1).alias("n_logins")
        )
    )
    hour = time_bucket_start(col("at"), HOUR)
    n_open = col("before") + col("change")
    hourly_blocks = net_deltas.withColumn(BLOCK, hour)
    return (
        with_preceding_aggregates(
            hourly_blocks, [], ["at"], sums={"before": col("change")}
        )
        .groupBy(hour.alias("hour"))
        .agg(
            F.sum("n_logins").alias("n_logins"),
            F.max(n_open).alias("peak_sessions"),
            F.min(when(n_open > 0, struct(-n_open, "at")))["at"].alias("peak_at"),
        )
        .filter("n_logins > 0 OR peak_sessions > 0")
    )


def suspected_bots(
    feeds: FeedTables, max_active_hours: int = 8, max_hourly_events: int = 15
) -> DataFrame:
    """Return users who exceeded the active-hours or events-per-hour threshold on any day.

    Events are pre-aggregated by user and hour, so even a heavy user has at most 24 rows per day.
    """
    events = union_all(
        records.select(
            "user_id", time_bucket_start(col(feed.time), HOUR).alias("hour")
        ).dropna()
        for feed, records in feeds.items()
    )
    hourly_counts = events.groupBy("user_id", "hour").count()
    daily_stats = hourly_counts.groupBy("user_id", col("hour").cast("date")).agg(
        F.sum("count").alias("n_events"),
        count("*").alias("n_hours"),
        F.max("count").alias("busiest_hour"),
    )
    is_suspect = (col("n_hours") > max_active_hours) | (
        col("busiest_hour") > max_hourly_events
    )
    user_stats = daily_stats.groupBy("user_id").agg(
        F.sum("n_events").alias("n_events"),
        count("*").alias("active_days"),
        count_if(is_suspect).alias("suspect_days"),
        F.max("n_hours").alias("most_hours_in_a_day"),
        F.max("busiest_hour").alias("most_events_in_an_hour"),
    )
    return user_stats.filter("suspect_days > 0")
