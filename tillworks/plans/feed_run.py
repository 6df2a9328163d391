"""Daily clickstream job: land the feeds, validate daily checkout totals, then bundle or alert."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillworks.clickstream.gate import ALARM, MERGE, checkout_totals, gate_status
from tillworks.feeds import CHECKOUTS, FEEDS, Feed, FeedTables
from tillworks.functions.columns import all_not_null, coalesce_zero
from tillworks.functions.money import rounded_money_sum
from tillworks.operators.frames import with_labels, literal_frame, union_all
from tillworks.plans.bundles import BundleStore
from tillworks.plans.landing import LandingZone
from tillworks.session import run_concurrently
from tillworks.sources import json_files
from tillworks.sources.feed_service import FeedSource
from tillworks.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

FAILED = "failed"


def ingest_feeds(
    spark: SparkSession, root: str, source: FeedSource, start: date, end: date
) -> DataFrame:
    """Ingest the days from ``start`` to ``end`` into ``root``, leaving other days unchanged.

    Every successful response is landed, regardless of the total. A day is then bundled (``merge``)
    unless a feed had no successful response (``failed``) or its checkout total is 0 or less
    (``alarm``). Neither fails the job, so one bad day does not block the others. An alarm clears
    the bundle from a previous run, while a failed day keeps it. Returns one row per day
    summarizing what this run landed, with the record count of the day's current bundle.
    """
    days = json_files.days_in_range(start, end)
    attempts = source.fetch(start, end)
    attempts.report()
    landing = LandingZone(spark, root)
    bundles = BundleStore(spark, root)
    landing.land_answers(attempts)

    calendar = literal_frame(spark, [(day,) for day in days], "ds date")
    daily_status = _compute_daily_totals(
        calendar, attempts.chosen(latest=True), landing.read_all(days)
    )
    status_rows = sorted(daily_status.collect())
    alarm_days = [row.ds for row in status_rows if row.status == ALARM]
    for day in alarm_days:
        log.warning("Alarm: the checkouts of %s total 0 or less", day)
    bundles.withdraw(alarm_days)
    passed_days = [row.ds for row in status_rows if row.status == MERGE]
    bundles.write(landing.read_all(passed_days))

    n_records = sum(col(f"n_{feed.name}") for feed in FEEDS)
    bundle_counts = bundles.sizes(days).select("ds", n_records.alias("n_bundled"))
    report = literal_frame(spark, status_rows, daily_status.schema)
    return report.join(bundle_counts, "ds", "left").fillna(0, ["n_bundled"])


def validate_landed_feeds(
    spark: SparkSession,
    landing_dir: str,
    start: date,
    end: date,
    root: str | None = None,
) -> DataFrame:
    """Validate and bundle daily JSON arrays in ``<landing_dir>/<feed>/`` without calling the service.

    A day with no checkout file is marked ``failed``, while a missing login or view file counts as
    an empty feed. A malformed file raises an error. Input files are not modified. Bundles are
    written under ``root`` (default: ``landing_dir``) and cleared for days in the range that do not
    pass. Returns one row per day, with the record count of each feed in its stored bundle.
    """

    def read_feed(feed: Feed) -> DataFrame:
        path = f"{landing_dir}/{feed.name}"
        return json_files.read_daily_arrays(
            spark, path, feed.schema, start, end, strict=False
        )

    days = json_files.days_in_range(start, end)
    bundles = BundleStore(spark, root or landing_dir)
    checkout_days = set(
        json_files.list_daily_paths(
            spark, f"{landing_dir}/{CHECKOUTS.name}", days
        ).values()
    )
    calendar_rows = [(day, day in checkout_days) for day in days]
    calendar = literal_frame(spark, calendar_rows, "ds date, came boolean")
    total = when(col("came"), coalesce_zero("checkout_total"))
    status = when(col("came"), gate_status(total)).otherwise(FAILED).alias("status")
    with ScratchFolder(spark) as scratch:
        # Parse every file exactly once, before modifying any bundle.
        parsed = run_concurrently(
            spark, lambda feed: scratch.keep(read_feed(feed)), FEEDS
        )
        feeds = FeedTables(*parsed.values())
        with_totals = calendar.join(checkout_totals(feeds.checkouts), "ds", "left")
        daily_status = with_totals.select("ds", total.alias("checkout_total"), status)
        status_rows = daily_status.collect()
        passed_days = {row.ds for row in status_rows if row.status == MERGE}
        bundles.withdraw(set(days) - passed_days)
        bundles.write(
            FeedTables(*(df.filter(col("ds").isin(passed_days)) for df in feeds))
        )
    return literal_frame(spark, status_rows, daily_status.schema).join(
        bundles.sizes(days), "ds", "left"
    )


def _compute_daily_totals(
    calendar: DataFrame, successful_attempts: DataFrame, landed: FeedTables
) -> DataFrame:
    """Count and total each day's landed records. Feeds with no successful response get nulls."""
    records = union_all(
        with_labels(
            df.select("ds", _record_amount(feed).alias("value")), feed=feed.name
        )
        for feed, df in landed.items()
    )
    feed_metrics = records.groupBy("feed", "ds").agg(
        count("*").alias("n"), rounded_money_sum("value").alias("total")
    )

    def pivot_metric(feed: Feed, metric: str) -> Column:
        return F.max(when(col("feed") == feed.name, col(metric)))

    daily_totals = (
        successful_attempts.join(feed_metrics, ["feed", "ds"], "left")
        .fillna(0)
        .groupBy("ds")
        .agg(
            *(pivot_metric(feed, "n").alias(f"n_{feed.name}") for feed in FEEDS),
            pivot_metric(CHECKOUTS, "total").alias("checkout_total"),
        )
    )
    has_all_feeds = all_not_null(*(f"n_{feed.name}" for feed in FEEDS))
    status = when(has_all_feeds, gate_status(col("checkout_total"))).otherwise(FAILED)
    return calendar.join(daily_totals, "ds", "left").withColumn("status", status)


def _record_amount(feed: Feed) -> Column:
    return col("total_value") if feed is CHECKOUTS else lit(0.0)
