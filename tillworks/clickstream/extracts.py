"""Feed extracts by date range and row limit, matching the feed service's behavior."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    nullifzero,
    when,
)

from tillworks.feeds import DEFAULT_EXTRACT_LIMIT
from tillworks.functions.columns import sort_key
from tillworks.functions.times import in_date_range, time_bucket
from tillworks.operators.frames import explode_range
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import ascending_nulls_last, top_k
from tillworks.operators.running import with_range_blocks, with_preceding_aggregates
from tillworks.sources.scratch import materialize

LOGIN_SORT_COLUMNS = ("login_time", "user_id")


def cart_views(
    views: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return add-to-cart views in an inclusive range of event dates. Bounds default to today."""
    return views.filter(
        col("added_to_cart") & in_date_range(col("view_time"), start, end)
    )


def get_earliest_logins(
    logins: DataFrame,
    start: date | None = None,
    end: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the earliest logins in an inclusive date range, numbered by ``position``.

    A ``limit`` of None or 0 uses the service default. A negative limit returns no rows.
    """
    in_range = logins.filter(in_date_range(col("login_time"), start, end))
    return top_k(
        in_range,
        ascending_nulls_last(LOGIN_SORT_COLUMNS),
        max(limit or DEFAULT_EXTRACT_LIMIT, 0),
    )


def extract_logins_for_requests(requests: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the earliest logins for each request, as in `get_earliest_logins`.

    Bounds default to the date of ``run_at``.

    A range join of requests to logins would scale with the product of the two tables. With logins
    globally sorted by time, each result is a contiguous range of row numbers, so a request only
    needs its starting offset. This allows an equi-join on row number that is no larger than the
    output.
    """
    run_date = col("run_at").cast("date")
    limit = coalesce(nullifzero("row_limit"), lit(DEFAULT_EXTRACT_LIMIT))
    valid_requests = requests.select(
        "envelope_id",
        coalesce("start_date", run_date).alias("first_day"),
        coalesce("end_date", run_date).alias("last_day"),
        limit.alias("limit"),
    ).filter("limit > 0 AND first_day <= last_day")
    max_limit = valid_requests.agg(F.max("limit")).first()[0] or 0

    time = col("login_time")
    logins = logins.filter(time.isNotNull()).select(
        time.cast("date").alias("day"), *LOGIN_SORT_COLUMNS
    )
    day_index = materialize(_build_day_index(logins, valid_requests, max_limit))

    start_offsets = day_index.select(col("day").alias("first_day"), "before")
    end_offsets = day_index.select(col("day").alias("last_day"), "through")
    ranges = valid_requests.join(broadcast(start_offsets), "first_day").join(
        broadcast(end_offsets), "last_day"
    )
    last_rank = least(col("before") + col("limit"), "through")
    requested_ranks = explode_range(ranges, col("before") + 1, last_rank, "place")
    position = (col("place") - col("before")).cast("int")
    matched = lookup(
        requested_ranks, _rank_logins(logins, day_index, max_limit), ["place"]
    )
    return matched.select(
        "envelope_id", position.alias("position"), "user_id", "login_time"
    )


def _build_day_index(
    logins: DataFrame, requests: DataFrame, max_limit: int
) -> DataFrame:
    """Build an index small enough to broadcast, with one row per login date or request bound.

    ``before`` and ``through`` are cumulative login counts at the start and end of the day. No
    request can return a login after the day's ``cutoff``, because at least ``max_limit`` logins
    precede it on that day.
    """
    minute_counts = logins.groupBy(
        "day", time_bucket(col("login_time"), 60).alias("minute")
    ).agg(count("*").alias("n"), F.max("login_time").alias("latest"))
    n_preceding = F.sum("n").over(Window.partitionBy("day").orderBy("minute")) - col(
        "n"
    )
    cutoff = when(n_preceding < max_limit, col("latest"))
    bounds = requests.select(explode(array("first_day", "last_day")).alias("day"))
    return (
        minute_counts.select("day", "n", cutoff.alias("cutoff"))
        .unionByName(bounds.withColumn("n", lit(0)), allowMissingColumns=True)
        .groupBy("day")
        .agg(F.sum("n").alias("n"), F.max("cutoff").alias("cutoff"))
        .withColumn("through", F.sum("n").over(Window.orderBy("day")))
        .withColumn("before", col("through") - col("n"))
    )


def _rank_logins(logins: DataFrame, day_index: DataFrame, max_limit: int) -> DataFrame:
    """Return each day's first ``max_limit`` logins with their global row number as ``place``."""
    candidates = (
        logins.join(broadcast(day_index), "day")
        .filter(col("login_time") <= col("cutoff"))
        .groupBy("before", *LOGIN_SORT_COLUMNS)
        .count()
        .withColumn("order", sort_key(LOGIN_SORT_COLUMNS))
    )
    running_counts = with_preceding_aggregates(
        with_range_blocks(candidates, ["order"]),
        ["before"],
        ["order"],
        sums={"ahead": col("count")},
    )
    n_preceding = col("ahead")
    day_offset = col("before")
    last_rank = day_offset + least(n_preceding + col("count"), lit(max_limit))
    ranked = explode_range(
        running_counts.drop("order"), day_offset + n_preceding + 1, last_rank, "place"
    )
    return ranked.select("place", *LOGIN_SORT_COLUMNS)
