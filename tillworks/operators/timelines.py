"""Time-based operators on events that share a key: range joins, as-of joins and sessionization.

To mitigate skew, hot keys are shuffled by key and time bucket, which spreads them over one group
per bucket. Events are only compared with events nearby in time. Null keys and timestamps never
match.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillworks.functions.columns import all_not_null, sort_key
from tillworks.functions.times import seconds_interval, time_bucket
from tillworks.operators.joins import lookup
from tillworks.operators.running import BLOCK, with_preceding_aggregates
from tillworks.operators.skew import HotKeys, find_hot_keys

SLOT = "_slot"
# Time span of a hot key's events that is sorted by a single task.
BLOCK_SECONDS = 300


@dataclass(frozen=True)
class DelayBounds:
    """Inclusive bounds on the delay between two events, in seconds."""

    shortest: int
    longest: int

    def __post_init__(self):
        if self.longest <= self.shortest:
            raise ValueError("The longest delay must be longer than the shortest")

    @property
    def width(self) -> int:
        return self.longest - self.shortest

    def separates(self, earlier: Column, later: Column) -> Column:
        """Return whether the delay between two timestamps is within the bounds."""
        return later.between(
            earlier + seconds_interval(self.shortest),
            earlier + seconds_interval(self.longest),
        )

    def slot(self, earlier: Column) -> Column:
        """Return the time bucket where an event's match interval starts. It ends in the next one."""
        return time_bucket(earlier + seconds_interval(self.shortest), self.width)

    def slots_before(self, later: Column) -> Column:
        """Return the two possible `slot` values of earlier events that can match ``later``."""
        bucket = time_bucket(later, self.width)
        return array(bucket, bucket - 1)


def join_following(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    time_cols: tuple[Column, Column],
    delay: DelayBounds,
    where: Column | None = None,
) -> DataFrame:
    """Left-join each earlier event to all later events with the same key within ``delay``.

    ``time_cols`` holds the event time of each side, and ``where`` is an additional join condition.
    """
    earlier_time, later_time = time_cols
    candidates = later.filter(isnotnull(key) & later_time.isNotNull())
    in_range = delay.separates(earlier_time, later_time)
    return lookup(
        earlier.withColumn(SLOT, delay.slot(earlier_time)),
        candidates.withColumn(SLOT, explode(delay.slots_before(later_time))),
        [key, SLOT],
        "left",
        where=in_range if where is None else where & in_range,
    ).drop(SLOT)


def flag_following(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    time_cols: tuple[Column, Column],
    delay: DelayBounds,
    flags: Mapping[str, Column],
) -> DataFrame:
    """Add a boolean column per flag: whether a later event within ``delay`` meets its condition.

    This avoids a pairwise join. A match interval covers the end of one time bucket and the start
    of the next, so it contains an event if and only if it contains the last event of the first
    bucket or the first event of the second.
    """
    earlier_time, later_time = time_cols
    bucketed = later.filter(isnotnull(key) & later_time.isNotNull()).select(
        "*", posexplode(delay.slots_before(later_time)).alias("_ahead", SLOT)
    )
    in_same_bucket = col("_ahead") == 0
    boundary_aggs, flag_cols = {}, {}
    for name, condition in flags.items():
        last, first = f"_last_{name}", f"_first_{name}"
        boundary_aggs[last] = F.max(when(condition & in_same_bucket, later_time))
        boundary_aggs[first] = F.min(when(condition & ~in_same_bucket, later_time))
        has_match = delay.separates(earlier_time, col(last)) | delay.separates(
            earlier_time, col(first)
        )
        flag_cols[name] = coalesce(has_match, lit(False))
    boundaries = bucketed.groupBy(key, SLOT).agg(
        *(expr.alias(name) for name, expr in boundary_aggs.items())
    )
    joined = lookup(
        earlier.withColumn(SLOT, delay.slot(earlier_time)),
        boundaries,
        [key, SLOT],
        "left",
    )
    return joined.withColumns(flag_cols).drop(SLOT, *boundary_aggs)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_cols: tuple[Column, Column],
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before its timestamp.

    With ``forward``, match the earliest event at or after it instead. Timestamp ties resolve to
    the smallest event, comparing columns in order with nulls last.
    """
    probe_time, event_time = time_cols
    event_cols = [name for name in events.columns if name != key]
    probes = probes.withColumn("_at", probe_time)
    events = events.select(
        key, event_time.alias("_at"), sort_key(event_cols).alias("_event")
    )
    timeline = probes.unionByName(
        events.filter(all_not_null(key, "_at")), allowMissingColumns=True
    )
    hot_keys = find_hot_keys(timeline, [key])
    matched = _asof_join_single_window(
        timeline.filter(~hot_keys.is_hot()), key, forward
    )
    if hot_keys:
        hot_key_matches = _asof_join_blocked(
            timeline.filter(hot_keys.is_hot()), key, forward
        )
        matched = matched.unionByName(hot_key_matches)
    match_cols = {name: col("_match")[name] for name in event_cols}
    return matched.withColumns(match_cols).drop("_at", "_event", "_match")


def _asof_join_single_window(timeline: DataFrame, key: str, forward: bool) -> DataFrame:
    """Return the probe rows with their ``_match``. On timestamp ties the smallest event sorts last."""
    time_order = desc_nulls_first("_at") if forward else asc_nulls_first("_at")
    window = Window.partitionBy(key).orderBy(time_order, desc_nulls_last("_event"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    match = F.last("_event", ignorenulls=True).over(running_window)
    return timeline.withColumn("_match", match).filter(isnull("_event"))


def _asof_join_blocked(timeline: DataFrame, key: str, forward: bool) -> DataFrame:
    """Run a skew-safe as-of join. Only distinct timestamps are sorted, regardless of duplicates."""
    distinct_times = (
        timeline.filter(all_not_null(key, "_at"))
        .groupBy(key, "_at")
        .agg(F.min("_event").alias("_event"))
        .withColumn(BLOCK, time_bucket(col("_at"), BLOCK_SECONDS))
    )
    nearest = with_preceding_aggregates(
        distinct_times,
        [key],
        ["_at"],
        lasts={"_passed": col("_event")},
        descending=forward,
    )
    matches = nearest.select(key, "_at", coalesce("_event", "_passed").alias("_match"))
    return lookup(timeline.filter(isnull("_event")), matches, [key, "_at"], "left")


def with_previous(events: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Deduplicate events and add a ``previous`` struct holding the key's preceding event.

    ``order_cols`` lists the event time column, then the remaining event columns as tiebreakers.
    """
    events = events.select(key, *order_cols).dropna()
    blocks = with_time_blocks(
        events.distinct(), order_cols[0], find_hot_keys(events, [key])
    )
    return with_preceding_aggregates(
        blocks, [key], order_cols, lasts={"previous": struct(*order_cols)}
    )


def with_time_blocks(events: DataFrame, time_col: str, hot_keys: HotKeys) -> DataFrame:
    """Add the `BLOCK` column for `with_preceding_aggregates`, splitting only hot keys by time."""
    return events.withColumn(
        BLOCK, when(hot_keys.is_hot(), time_bucket(col(time_col), BLOCK_SECONDS))
    )


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each key's events into one partial session per time bucket of ``gap_seconds``.

    Events in a bucket are less than ``gap_seconds`` apart, so they always share a session.
    """
    return (
        events.filter(all_not_null(key, time_col))
        .groupBy(key, time_bucket(col(time_col), gap_seconds).alias(SLOT))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
        )
        .drop(SLOT)
    )


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Merge partial and existing sessions. A session ends after ``gap_seconds`` of inactivity.

    The window holds at most one partial and one existing session per time bucket, regardless of
    how many events the key has.
    """
    sum_cols = partial_sessions.drop(key, "session_start", "session_end").columns
    window = Window.partitionBy(key).orderBy("session_start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expires_at = F.max("session_end").over(preceding_window) + seconds_interval(
        gap_seconds
    )
    return (
        partial_sessions.withColumn("_opens", col("session_start") > expires_at)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_session")
    )


def find_extendable_sessions(
    sessions: DataFrame, new_sessions: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Return stored sessions that share a key with ``new_sessions`` and are recent enough to extend.

    The time filter is pushed down to the file scan, which skips sessions from earlier days.
    """
    cutoff = new_sessions.agg(
        F.min("session_start") - seconds_interval(gap_seconds)
    ).scalar()
    recent = sessions.filter(col("session_end") >= cutoff)
    return recent.join(new_sessions.select(key).distinct(), key, "left_semi")
