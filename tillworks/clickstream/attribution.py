"""Last-touch and linear attribution of checkouts to referrers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillworks.feeds import LOGINS
from tillworks.functions.columns import all_not_null, coalesce_zero
from tillworks.functions.times import DAY, seconds_interval
from tillworks.operators.running import with_preceding_aggregates
from tillworks.operators.skew import find_hot_keys
from tillworks.operators.timelines import asof_join, with_time_blocks

# The feed's known referrers, plus a fallback for unknown or null values.
CHANNELS = (*LOGINS.labels["referrer"], "other")
UNATTRIBUTED = "unattributed"

# Tie-break order for equal timestamps: login window starts, then checkouts, then window expiries.
_STARTS, _CHECKS_OUT, _EXPIRES = range(3)


def last_touch_attribution(checkouts: DataFrame, logins: DataFrame) -> DataFrame:
    """Attribute each checkout to the user's latest login at or before it (unbounded lookback)."""
    return asof_join(
        checkouts.select("ds", "user_id", "checkout_time", "total_value"),
        logins.select("user_id", "login_time", "referrer", "device"),
        "user_id",
        (col("checkout_time"), col("login_time")),
    )


def linear_attribution(
    checkouts: DataFrame, logins: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Split each completed checkout equally among the user's logins in the lookback window.

    Returns the checkouts and value credited to each of the `CHANNELS`. Checkouts with no login in
    the window are `UNATTRIBUTED`. Running counts over each user's timeline track the logins in the
    window per channel, which avoids joining checkouts to logins.
    """
    timeline = _build_timeline(
        checkouts.filter("abandoned_cart IS NOT TRUE"), logins, lookback_days
    )
    event_totals = timeline.groupBy("user_id", "at", "phase", "channel").agg(
        count("*").alias("n"), coalesce_zero(F.sum("total_value")).alias("value")
    )
    delta = when(col("phase") == _EXPIRES, -col("n")).otherwise(col("n"))
    running_counts = with_preceding_aggregates(
        with_time_blocks(event_totals, "at", find_hot_keys(timeline, ["user_id"])),
        ["user_id"],
        ["at", "phase", "channel"],
        sums={channel: when(col("channel") == channel, delta) for channel in CHANNELS},
    )

    n_logins = sum(map(col, CHANNELS))
    share = col("share")
    shares = {channel: try_divide(channel, n_logins) for channel in CHANNELS}
    shares[UNATTRIBUTED] = (n_logins == 0).cast("double")
    return (
        running_counts.filter(col("phase") == _CHECKS_OUT)
        .withColumns(shares)
        .unpivot(["n", "value"], list(shares), "referrer", "share")
        .filter(share > 0)
        .groupBy("referrer")
        .agg(
            F.sum(share * col("n")).alias("credited_checkouts"),
            F.sum(share * col("value")).alias("credited_value"),
        )
    )


def _build_timeline(
    checkouts: DataFrame, logins: DataFrame, lookback_days: int
) -> DataFrame:
    def event_columns(time: Column, phase: int) -> list[Column]:
        return [time.alias("at"), lit(phase).alias("phase")]

    time = col("login_time")
    referrer = col("referrer")
    start = event_columns(time, _STARTS)
    expiry = event_columns(time + seconds_interval(lookback_days * DAY), _EXPIRES)
    login_events = logins.filter(all_not_null("user_id", "login_time")).select(
        "user_id",
        inline(array(struct(*start), struct(*expiry))),
        when(referrer.isin(*CHANNELS), referrer).otherwise("other").alias("channel"),
    )
    checkout_events = checkouts.select(
        "user_id", *event_columns(col("checkout_time"), _CHECKS_OUT), "total_value"
    )
    return login_events.unionByName(checkout_events, allowMissingColumns=True)
