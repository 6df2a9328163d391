"""Batch job entry points. Each reads a directory of input tables and reports on what it wrote.

Output is written under ``root``. If omitted, the job does a trial run in a scratch directory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.entities import CUSTOMERS, ORDERS, PRODUCTS
from tillworks.operators.frames import day_range, with_labels, union_all
from tillworks.operators.joins import lookup
from tillworks.plans import erasure, exports, feed_run, snapshots, upload_run
from tillworks.plans.bundles import BundleStore
from tillworks.plans.customer_history import CustomerHistory
from tillworks.plans.event_tables import EventTables
from tillworks.plans.landing import LandingZone
from tillworks.plans.order_merge import DailySalesStore, OrderStore
from tillworks.plans.sales_star import SalesStarSchema
from tillworks.retail.queries import load_silver
from tillworks.sources.feed_service import FeedSource, RecordedTransport
from tillworks.sources.inputs import Inputs
from tillworks.sources.scratch import folder_or_scratch, materialize


def ingest_daily_feeds(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land, validate and bundle every day of the recorded service responses."""
    responses = Inputs(spark, data_dir).table("feed_responses")
    source = FeedSource(RecordedTransport(responses))
    root = folder_or_scratch(spark, root)
    return feed_run.ingest_feeds(spark, root, source, *day_range(responses))


def rerun_feed_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the feed tables, then overwrite the days that were refetched in the recorded responses."""
    inputs = Inputs(spark, data_dir)
    responses = inputs.table("feed_responses")
    landing = LandingZone(spark, folder_or_scratch(spark, root))
    landing.land_records(inputs.all_feeds())
    landing.land_answers(
        FeedSource(RecordedTransport(responses)).fetch(*day_range(responses))
    )
    return landing.inventory()


def bundle_feeds(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the feed tables as daily JSON bundles and return a summary of their arrays."""
    bundles = BundleStore(spark, folder_or_scratch(spark, root))
    bundles.write(Inputs(spark, data_dir).all_feeds())
    return bundles.inventory()


def save_feed_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the all-feeds extracts by run timestamp and return the record counts for each run."""
    envelopes = Inputs(spark, data_dir).table("feed_envelopes")
    return snapshots.save_snapshots(envelopes, folder_or_scratch(spark, root))


def upsert_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the clean orders, merge all subsequent updates and return the active orders."""
    store = OrderStore(spark, folder_or_scratch(spark, root))
    store.start(load_silver(spark, data_dir).clean(ORDERS))
    store.merge(Inputs(spark, data_dir).table("order_updates"))
    return store.read()


def export_order_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge all order updates and export the resulting change feed for a warehouse."""
    root = folder_or_scratch(spark, root)
    store = OrderStore(spark, root)
    store.start(load_silver(spark, data_dir).clean(ORDERS))
    updates = Inputs(spark, data_dir).table("order_updates")
    return store.merge_and_export(updates, f"{root}/warehouse/order_changes")


def refresh_daily_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build daily sales, apply order updates and return the result with the previous order counts."""
    silver = load_silver(spark, data_dir)
    store = DailySalesStore(spark, folder_or_scratch(spark, root), silver.dimensions)
    store.start(silver.clean(ORDERS))
    previous_counts = store.read().select(
        "order_day", col("total_orders").alias("previous_orders")
    )
    store.refresh(Inputs(spark, data_dir).table("order_updates"))
    return lookup(store.read(), previous_counts, ["order_day"], "left").fillna(
        0, ["previous_orders"]
    )


def customer_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the customers, merge all subsequent updates as new versions and return the history."""
    history = CustomerHistory(spark, folder_or_scratch(spark, root))
    history.start(load_silver(spark, data_dir).clean(CUSTOMERS))
    history.merge(Inputs(spark, data_dir).table("customer_updates"))
    return history.read()


def build_event_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split: date = date(2025, 12, 18),
) -> DataFrame:
    """Load the feeds into tables by event day in two runs: before ``split``, then from it onward."""
    feeds = Inputs(spark, data_dir).all_feeds()
    start, end = day_range(union_all(records.select("ds") for records in feeds))
    tables = EventTables(spark, folder_or_scratch(spark, root))
    tables.load(feeds, start, split - timedelta(days=1))
    tables.load(feeds, split, end)
    return tables.inventory()


def build_sales_star(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the order fact table and its two dimensions, and return the orders joined to both."""
    star = SalesStarSchema(spark, root := folder_or_scratch(spark, root))
    history = customer_history(spark, data_dir, root)
    orders = upsert_orders(spark, data_dir, root)
    star.build(history, load_silver(spark, data_dir).clean(PRODUCTS), orders)
    return star.read()
