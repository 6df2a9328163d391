"""Streaming jobs for logins, product views and checkouts.

Jobs whose state grows with the input accept a ``lateness`` watermark delay to bound it. See
`with_event_time`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tillworks.clickstream import gate
from tillworks.clickstream.funnel import CHECKOUT_DELAY
from tillworks.clickstream.sessions import SESSION_GAP_SECONDS
from tillworks.feeds import LOGINS
from tillworks.functions.columns import all_not_null, coalesce_zero
from tillworks.functions.times import HOUR, from_instant, time_bucket_start
from tillworks.operators.frames import build_date_spine
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_per_group
from tillworks.operators.timelines import (
    SLOT,
    build_partial_sessions,
    merge_sessions,
    find_extendable_sessions,
)
from tillworks.streaming.job import StreamJob, cached, with_event_time


class CheckoutGate(StreamJob):
    """Maintains the daily checkout total and alert status. The state is one row per day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.totals = self.own_table("checkout_totals")

    def writer(self, checkouts: DataFrame) -> DataStreamWriter:
        totals = gate.checkout_totals(checkouts)
        return totals.writeStream.outputMode("complete").foreachBatch(
            self.totals.replace
        )

    def result(self) -> DataFrame:
        totals = self.totals.read()
        return gate.revenue_gate(build_date_spine(totals, "ds"), totals)


class HourlyLogins(StreamJob):
    """Counts logins per hour and device, deduplicating redelivered records."""

    def __init__(self, spark: SparkSession, root: str, lateness: str | None = None):
        super().__init__(spark, root)
        self.lateness = lateness
        self.hours = self.own_table("hourly_logins")

    def writer(self, logins: DataFrame) -> DataStreamWriter:
        """Deduplicate logins, using batch timestamps to drop records seen in earlier batches.

        ``dropDuplicates`` would shuffle all duplicates of a record to one task. An aggregation
        combines them map-side, before the shuffle.
        """
        valid_logins = logins.filter(isnotnull("login_time"))
        new_logins = (
            with_event_time(valid_logins, "login_time", "logged_in_at", self.lateness)
            .withColumn("batch_time", current_timestamp())
            .groupBy("logged_in_at", *LOGINS.fields)
            .agg(
                (F.min("batch_time") == F.max("batch_time")).alias("in_one_batch_only")
            )
            .filter("in_one_batch_only")
        )
        return new_logins.writeStream.outputMode("update").foreachBatch(self._add)

    def result(self) -> DataFrame:
        mean = try_divide("seconds", "n_timed").alias("mean_session_duration")
        return self.hours.read().select(
            "window_start", "device", "n_logins", "n_new_users", mean
        )

    def _add(self, logins: DataFrame, batch_id: int) -> None:
        metrics = {
            "n_logins": lit(1),
            "n_new_users": coalesce_zero(col("is_new_user").cast("int")),
            "n_timed": isnotnull("session_duration").cast("int"),
            "seconds": coalesce_zero("session_duration"),
        }
        window_start = time_bucket_start(col("login_time"), HOUR).alias("window_start")
        df = logins.withColumns(metrics).select(window_start, "device", *metrics)
        if self.hours.exists():
            df = df.unionByName(self.hours.read())
        totals = df.groupBy("window_start", "device").agg(
            *(F.sum(c).alias(c) for c in metrics)
        )
        self.hours.replace(totals, batch_id)


class TrendingProducts(StreamJob):
    """Maintains the top ``k`` products by views per 24-hour window, sliding every six hours.

    Counts only increase, so a window's new top ``k`` must come from its previous top ``k`` and the
    products updated in the current batch. Only those candidates are ranked.
    """

    def __init__(
        self, spark: SparkSession, root: str, lateness: str | None = None, k: int = 10
    ):
        super().__init__(spark, root)
        self.lateness = lateness
        self.k = k
        self.leaders = self.own_table("trending_products")

    def writer(self, views: DataFrame) -> DataStreamWriter:
        valid_views = views.filter(all_not_null("view_time", "product_id"))
        counts = (
            with_event_time(valid_views, "view_time", "viewed_at", self.lateness)
            .groupBy(window("viewed_at", "24 hours", "6 hours"), "product_id")
            .agg(
                count("*").alias("n_views"), count_if("added_to_cart").alias("n_carts")
            )
            .withColumn("window_start", from_instant(col("window.start")))
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._rank)

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _rank(self, counts: DataFrame, batch_id: int) -> None:
        top_k = self._best(counts)
        if self.leaders.exists():
            candidates = top_k.unionByName(self.leaders.read())
            latest_counts = (F.max(name).alias(name) for name in ("n_views", "n_carts"))
            top_k = self._best(
                candidates.groupBy("window_start", "product_id").agg(*latest_counts)
            )
        self.leaders.replace(top_k, batch_id)

    def _best(self, counts: DataFrame) -> DataFrame:
        order_by = [desc("n_views"), asc("product_id")]
        top_k = top_per_group(counts, ["window_start"], order_by, self.k)
        return top_k.select(
            "window_start", "position", "product_id", "n_views", "n_carts"
        )


class CartCheckouts(StreamJob):
    """Joins add-to-cart views to subsequent checkouts, regardless of which side arrives first.

    The join state is keyed by user and time slot to reduce skew from very active users. A late
    checkout can still match any cart, so the stream does not emit carts as unmatched. They are
    derived from the stored carts with an anti join when the result is read.
    """

    SCHEMA = (
        "user_id string, view_time timestamp_ntz, product_id bigint, "
        "checkout_time timestamp_ntz, total_value double"
    )

    def __init__(self, spark: SparkSession, root: str, lateness: str | None = None):
        super().__init__(spark, root)
        self.lateness = lateness
        self.path = f"{self.folder}/carts_and_matches"

    def writer(self, views: DataFrame, checkouts: DataFrame) -> DataStreamWriter:
        view_time = col("view_time")
        checkout_time = col("checkout_time")
        cart_views = views.filter(
            col("added_to_cart") & all_not_null("user_id", "view_time")
        )
        carts = cart_views.select("user_id", view_time, "product_id")
        slots = explode(CHECKOUT_DELAY.slots_before(checkout_time)).alias(SLOT)
        candidates = checkouts.select("user_id", checkout_time, "total_value", slots)
        candidates = with_event_time(
            candidates, "checkout_time", "checked_out_at", self.lateness
        )
        matches = (
            with_event_time(carts, "view_time", "viewed_at", self.lateness)
            .withColumn(SLOT, CHECKOUT_DELAY.slot(view_time))
            .join(candidates, ["user_id", SLOT])
            .filter(CHECKOUT_DELAY.separates(col("viewed_at"), col("checked_out_at")))
            .drop(SLOT, "viewed_at", "checked_out_at")
        )
        events = matches.unionByName(carts, allowMissingColumns=True)
        return events.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        """Return all matches, plus the unmatched carts with null checkout columns."""
        events = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        matches = events.filter(isnotnull("checkout_time"))
        carts = events.filter(isnull("checkout_time"))
        matched = matches.select("user_id", "view_time").distinct()
        return matches.unionByName(lookup(carts, matched, matched.columns, "left_anti"))


class ViewSessions(StreamJob):
    """Sessionizes product views incrementally. A late view may extend a session or merge two.

    Each batch's views are merged with the same user's stored sessions within the session gap, and
    only those sessions are rewritten. Spark's ``session_window`` needs a watermark to work
    incrementally, and would drop late views.
    """

    def __init__(self, spark: SparkSession, root: str, gap: int = SESSION_GAP_SECONDS):
        super().__init__(spark, root)
        self.gap = gap
        self.sessions = self.own_keyed_table("sessions", ["user_id", "session_start"])

    def writer(self, views: DataFrame) -> DataStreamWriter:
        projected_views = views.select(
            "user_id", "view_time", "added_to_cart", "time_on_page"
        )
        return projected_views.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _merge(self, views: DataFrame, batch_id: int) -> None:
        metrics = {
            "n_views": lit(1),
            "n_carts": coalesce_zero(col("added_to_cart").cast("int")),
            "seconds_on_page": coalesce_zero("time_on_page"),
        }
        incoming = build_partial_sessions(
            views, "user_id", "view_time", self.gap, metrics
        )
        if not self.sessions.exists():
            self.sessions.replace(
                merge_sessions(incoming, "user_id", self.gap), batch_id
            )
            return
        with cached(incoming):
            existing = find_extendable_sessions(
                self.sessions.read(), incoming, "user_id", self.gap
            )
            merged = merge_sessions(incoming.unionByName(existing), "user_id", self.gap)
            self.sessions.upsert(merged, batch_id, clear=existing)
