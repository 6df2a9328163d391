"""Entry points that run the streaming jobs over all available data in an input directory.

Given the ``root`` of a previous run, a job resumes from its checkpoint and processes only new
files. Without a ``root``, it does a trial run in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.retail.queries import load_silver
from tillworks.sources.inputs import Inputs
from tillworks.sources.scratch import folder_or_scratch
from tillworks.streaming import clickstream, retail


def stream_bronze_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append uploaded order files to bronze exactly once, and count each file's lines."""
    job = retail.BronzeOrders(spark, folder_or_scratch(spark, root))
    return job.run(Inputs(spark, data_dir).stream("csv_files"))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update daily sales incrementally from the stream of raw orders."""
    dimensions = load_silver(spark, data_dir).dimensions
    job = retail.DailySales(spark, folder_or_scratch(spark, root), dimensions)
    return job.run(Inputs(spark, data_dir).stream("raw_orders"))


def stream_payment_status(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each order's current payment, handling payments that arrive out of order."""
    job = retail.PaymentStatus(spark, folder_or_scratch(spark, root))
    return job.run(Inputs(spark, data_dir).stream("raw_payments"))


def stream_checkout_gate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the daily checkout total and alert status as checkouts arrive."""
    job = clickstream.CheckoutGate(spark, folder_or_scratch(spark, root))
    return job.run(Inputs(spark, data_dir).stream("feed_checkouts"))


def stream_hourly_logins(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count logins per hour and device, deduplicating redelivered records."""
    job = clickstream.HourlyLogins(spark, folder_or_scratch(spark, root))
    return job.run(Inputs(spark, data_dir).stream("feed_logins"))


def stream_trending_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank the ten most viewed products per 24-hour window, sliding every six hours."""
    job = clickstream.TrendingProducts(spark, folder_or_scratch(spark, root))
    return job.run(Inputs(spark, data_dir).stream("feed_views"))


def stream_cart_checkouts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join add-to-cart views to subsequent checkouts, keeping unmatched carts."""
    inputs = Inputs(spark, data_dir)
    job = clickstream.CartCheckouts(spark, folder_or_scratch(spark, root))
    return job.run(inputs.stream("feed_views"), inputs.stream("feed_checkouts"))


def stream_user_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build browsing sessions from the stream of product views."""
    job = clickstream.ViewSessions(spark, folder_or_scratch(spark, root))
    return job.run(Inputs(spark, data_dir).stream("feed_views"))
