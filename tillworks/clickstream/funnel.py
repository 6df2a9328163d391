"""Conversion funnel from login to product view, add-to-cart and checkout.

The feeds' only shared join key is ``user_id``, so steps are matched by the delay between events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, try_divide

from tillworks.feeds import LOGINS, FeedTables
from tillworks.functions.times import MINUTE, seconds_interval
from tillworks.operators.frames import with_labels, union_all
from tillworks.operators.timelines import (
    DelayBounds,
    flag_following,
    join_following,
    asof_join,
)

# Expected delays: 1 to 10 minutes from login to view, and 5 to 15 from add-to-cart to checkout.
VIEW_DELAY = DelayBounds(60, 600)
CHECKOUT_DELAY = DelayBounds(300, 900)


def build_funnel_paths(
    feeds: FeedTables,
    view_delay: DelayBounds = VIEW_DELAY,
    checkout_delay: DelayBounds = CHECKOUT_DELAY,
) -> DataFrame:
    """Return one row per login-view-checkout path, with nulls for steps not reached."""
    login_time = col("login_time")
    view_time = col("view_time")
    login_views = join_following(
        feeds.logins.select("ds", "user_id", "login_time"),
        feeds.views.select("user_id", "view_time", "product_id", "added_to_cart"),
        "user_id",
        (login_time, view_time),
        view_delay,
    )
    # Logins without a view never match. Falling back to login_time spreads them over time buckets.
    return join_following(
        login_views,
        feeds.checkouts.select("user_id", "checkout_time", "total_value"),
        "user_id",
        (coalesce(view_time, login_time), col("checkout_time")),
        checkout_delay,
        where=col("added_to_cart"),
    )


def with_funnel_flags(
    feeds: FeedTables,
    view_delay: DelayBounds = VIEW_DELAY,
    checkout_delay: DelayBounds = CHECKOUT_DELAY,
) -> DataFrame:
    """Add ``viewed``, ``carted`` and ``checked_out`` to each login without enumerating paths."""
    added_to_cart = col("added_to_cart")
    views = flag_following(
        feeds.views.select("user_id", "view_time", added_to_cart),
        feeds.checkouts,
        "user_id",
        (col("view_time"), col("checkout_time")),
        checkout_delay,
        {"bought": lit(True)},
    )
    return flag_following(
        feeds.logins,
        views,
        "user_id",
        (col("login_time"), col("view_time")),
        view_delay,
        {
            "viewed": lit(True),
            "carted": added_to_cart,
            "checked_out": added_to_cart & col("bought"),
        },
    )


def conversion_by_segment(
    feeds: FeedTables, dimensions: Sequence[str] = tuple(LOGINS.labels)
) -> DataFrame:
    """Return funnel step counts and the conversion rate for each value of each login dimension."""
    steps = ["viewed", "carted", "checked_out"]
    step_counts = (count_if(step).alias(f"n_{step}") for step in steps)
    return (
        with_funnel_flags(feeds)
        .unpivot(steps, list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(count("*").alias("n_logins"), *step_counts)
        .withColumn("conversion", col("n_checked_out") / col("n_logins"))
    )


def daily_conversion(feeds: FeedTables) -> DataFrame:
    """Return step counts and step-to-step ratios per ``ds``, without matching individual events."""
    steps = {
        "n_logins": feeds.logins,
        "n_views": feeds.views,
        "n_carts": feeds.views.filter("added_to_cart"),
        "n_checkouts": feeds.checkouts,
    }
    records = union_all(
        with_labels(df.select("ds"), step=step) for step, df in steps.items()
    )
    counts = (count_if(col("step") == step).alias(step) for step in steps)
    rates = {
        "views_per_login": try_divide("n_views", "n_logins"),
        "carts_per_view": try_divide("n_carts", "n_views"),
        "checkouts_per_cart": try_divide("n_checkouts", "n_carts"),
    }
    return records.groupBy("ds").agg(*counts).withColumns(rates)


def step_delays(feeds: FeedTables) -> DataFrame:
    """Return the distribution of whole ``minutes`` since the user's latest event of the prior step.

    Use this to check that `VIEW_DELAY` and `CHECKOUT_DELAY` still fit the data. ``minutes`` is
    null for events with no prior step.
    """
    logins = feeds.logins.select("user_id", "login_time")
    views = feeds.views.select("user_id", "view_time")
    carts = feeds.views.filter("added_to_cart").select("user_id", "view_time")
    checkouts = feeds.checkouts.select("user_id", "checkout_time")
    event_time = col("time")
    previous_time = col("since")
    minutes = floor((event_time - previous_time).cast("bigint") / MINUTE)

    def compute_delays(step: str, earlier: DataFrame, later: DataFrame) -> DataFrame:
        earlier = earlier.toDF("user_id", "since")
        later = later.toDF("user_id", "time").dropna()
        joined = asof_join(later, earlier, "user_id", (event_time, previous_time))
        return with_labels(joined, step=step).withColumn("minutes", minutes)

    delays = [
        compute_delays("login_to_view", logins, views),
        compute_delays("cart_to_checkout", carts, checkouts),
    ]
    counts = (
        union_all(delays).groupBy("step", "minutes").agg(count("*").alias("n_events"))
    )
    step_total = F.sum("n_events").over(Window.partitionBy("step"))
    return counts.withColumn("share", col("n_events") / step_total)


def abandoned_carts(
    views: DataFrame, checkouts: DataFrame, delay: DelayBounds = CHECKOUT_DELAY
) -> DataFrame:
    """Return carts with no completed checkout within ``delay``, and the user's next checkout time.

    One forward as-of join is enough: the first completed checkout at or after the window start
    either falls inside the window or is the next one after it.
    """
    carts = views.filter("added_to_cart").select("user_id", "view_time", "product_id")
    completed = checkouts.filter("abandoned_cart IS NOT TRUE")
    view_time = col("view_time")
    next_checkout = col("next_checkout_time")
    joined = asof_join(
        carts.dropna(),
        completed.select("user_id", col("checkout_time").alias("next_checkout_time")),
        "user_id",
        (view_time + seconds_interval(delay.shortest), next_checkout),
        forward=True,
    )
    is_abandoned = next_checkout.isNull() | ~delay.separates(view_time, next_checkout)
    return joined.filter(is_abandoned).distinct()
