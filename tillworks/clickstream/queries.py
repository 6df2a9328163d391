"""Clickstream queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.clickstream import (
    attribution,
    audience,
    envelopes,
    extracts,
    funnel,
    gate,
    payloads,
    quality,
    sessions,
    traffic,
)
from tillworks.feeds import CHECKOUTS, LOGINS, VIEWS
from tillworks.operators.frames import day_range, build_date_spine, union_all
from tillworks.operators.graphs import page_rank
from tillworks.sources.feed_service import FeedSource, RecordedTransport
from tillworks.sources.inputs import Inputs
from tillworks.sources.scratch import folder_or_scratch
from tillworks.sources.tables import KeyedTable


def replay_login_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins for all recorded days through the feed source, logging failed attempts."""
    responses = Inputs(spark, data_dir).table("feed_responses")
    source = FeedSource(RecordedTransport(responses))
    return source.read(LOGINS, *day_range(responses), strict=False)


def feed_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed service's reliability and errors per feed and day."""
    responses = Inputs(spark, data_dir).table("feed_responses")
    return (
        FeedSource(RecordedTransport(responses)).fetch(*day_range(responses)).health()
    )


def decode_view_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode successful views responses into typed records, flagging malformed bodies."""
    responses = Inputs(spark, data_dir).table("feed_responses")
    ok_responses = responses.filter(
        (col("feed") == VIEWS.name) & (col("http_status") == 200)
    )
    return payloads.decode_payloads(ok_responses.select("response_id", "body"), VIEWS)


def encode_login_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each login as a JSON record in the feed service's format."""
    payload = payloads.encode_record(LOGINS, whole_seconds=True)
    return (
        Inputs(spark, data_dir)
        .feed(LOGINS)
        .select("ds", "user_id", payload.alias("payload"))
    )


def envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the all-feeds envelopes and union the main fields of the three typed tables."""
    logins, views, checkouts = (
        table.withColumnRenamed(feed.time, "event_time")
        for feed, table in envelopes.parse_feed_tables(
            _read_envelopes(spark, data_dir)
        ).items()
    )
    main_fields = ["user_id", "event_time", "product_id", "total_value"]
    return (
        logins.unionByName(views, allowMissingColumns=True)
        .unionByName(checkouts, allowMissingColumns=True)
        .select("envelope_id", "source_key", "position", "feed", *main_fields)
    )


def envelope_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records under each top-level key of the all-feeds envelopes."""
    return envelopes.count_records_by_key(_read_envelopes(spark, data_dir))


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("feed_envelopes").select("envelope_id", "body")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, late and invalid records per feed and day."""
    feeds = Inputs(spark, data_dir).all_feeds()
    return union_all(
        quality.quality_report(records, feed) for feed, records in feeds.items()
    )


def feed_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in device, referrer and other labels against the preceding week."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        quality.label_drift(inputs.feed(feed), feed) for feed in (LOGINS, CHECKOUTS)
    )


def checkout_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkout total and alert status for each day in the feeds' date range."""
    feeds = Inputs(spark, data_dir).all_feeds()
    date_spine = build_date_spine(
        union_all(records.select("ds") for records in feeds), "ds"
    )
    return gate.revenue_gate(date_spine, gate.checkout_totals(feeds.checkouts))


def checkout_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's checkout total for anomalies against the preceding week."""
    return gate.detect_anomalies(checkout_gate(spark, data_dir))


def login_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest logins in each recorded extract request's date range, up to its limit."""
    inputs = Inputs(spark, data_dir)
    return extracts.extract_logins_for_requests(
        inputs.table("feed_envelopes"), inputs.feed(LOGINS)
    )


def cart_views_in_window(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2025, 12, 1),
    end: date | None = date(2025, 12, 5),
) -> DataFrame:
    """Return add-to-cart views in an inclusive date range. A ``None`` bound means today."""
    return extracts.cart_views(Inputs(spark, data_dir).feed(VIEWS), start, end)


def funnel_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each login to its subsequent views, and those views to their subsequent checkouts."""
    return funnel.build_funnel_paths(Inputs(spark, data_dir).all_feeds())


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views per login, carts per view and checkouts per cart."""
    return funnel.daily_conversion(Inputs(spark, data_dir).all_feeds())


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel conversion of logins by device, browser, referrer and country."""
    return funnel.conversion_by_segment(Inputs(spark, data_dir).all_feeds())


def funnel_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of login-to-view and cart-to-checkout delays, in minutes."""
    return funnel.step_delays(Inputs(spark, data_dir).all_feeds())


def checkout_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each checkout to the referrer and device of the latest preceding login."""
    inputs = Inputs(spark, data_dir)
    return attribution.last_touch_attribution(
        inputs.feed(CHECKOUTS), inputs.feed(LOGINS)
    )


def referrer_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute checkouts and their value to referrers, linearly over the prior week's logins."""
    inputs = Inputs(spark, data_dir)
    return attribution.linear_attribution(inputs.feed(CHECKOUTS), inputs.feed(LOGINS))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart items that were not checked out in time, with the user's next purchase time."""
    inputs = Inputs(spark, data_dir)
    return funnel.abandoned_carts(inputs.feed(VIEWS), inputs.feed(CHECKOUTS))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events across all feeds with a 30-minute inactivity gap."""
    return sessions.user_sessions(Inputs(spark, data_dir).all_feeds())


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent login sessions per hour, for capacity planning."""
    return traffic.hourly_peaks(Inputs(spark, data_dir).feed(LOGINS))


def suspected_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely bots by their active hours per day and events per hour."""
    return traffic.suspected_bots(Inputs(spark, data_dir).all_feeds())


def product_view_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over user transitions between product pages."""
    return page_rank(
        sessions.product_transitions(Inputs(spark, data_dir).feed(VIEWS))
    ).select(
        col("node").alias("product_id"),
        col("n_in").alias("moves_in"),
        col("n_out").alias("moves_out"),
        "score",
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user counts and first-time users for each day."""
    return audience.rolling_active_users(Inputs(spark, data_dir).feed(LOGINS))


def approx_weekly_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert daily user sketches, then estimate weekly users from the stored sketches alone."""
    sketch_table = KeyedTable(
        spark, f"{folder_or_scratch(spark, root)}/daily_users", ["feed", "ds"]
    )
    sketch_table.upsert(
        audience.daily_user_sketches(Inputs(spark, data_dir).all_feeds())
    )
    return audience.weekly_users(sketch_table.read())
