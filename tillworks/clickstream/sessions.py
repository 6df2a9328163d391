"""Sessionisation of user events by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.feeds import CHECKOUTS, FEEDS, FeedTables
from tillworks.functions.columns import coalesce_zero
from tillworks.functions.money import to_cents, round_to_cents
from tillworks.functions.times import seconds_interval
from tillworks.operators.frames import with_labels, union_all
from tillworks.operators.timelines import (
    build_partial_sessions,
    merge_sessions,
    with_previous,
)

SESSION_GAP_SECONDS = 1800


def user_sessions(
    feeds: FeedTables, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build sessions across all three feeds, with per-feed event counts and checkout value.

    Records are deduplicated, even if the duplicates were delivered on different days.
    """
    event_dfs = []
    for feed, records in feeds.items():
        cents = to_cents("total_value") if feed is CHECKOUTS else lit(0.0)
        deduped = records.select(*feed.fields).distinct()
        events = deduped.select(
            "user_id", col(feed.time).alias("time"), cents.alias("cents")
        )
        event_dfs.append(with_labels(events, feed=feed.name))
    feed_flags = {
        f"n_{feed.name}": (col("feed") == feed.name).cast("int") for feed in FEEDS
    }
    partial_sessions = build_partial_sessions(
        union_all(event_dfs),
        "user_id",
        "time",
        gap_seconds,
        feed_flags | {"cents": coalesce_zero("cents")},
    )
    sessions = merge_sessions(partial_sessions, "user_id", gap_seconds)
    return sessions.withColumn(
        "checkout_value", round_to_cents(col("cents") / 100)
    ).drop("cents")


def product_transitions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one ``src, dst`` edge per transition between different product pages in a session."""
    lagged_views = with_previous(views, "user_id", ["view_time", "product_id"])
    within_gap = col("view_time") <= col("previous.view_time") + seconds_interval(
        gap_seconds
    )
    src = col("previous.product_id")
    dst = col("product_id")
    return lagged_views.filter(within_gap & (src != dst)).select(
        src.alias("src"), dst.alias("dst")
    )
