"""Load the landed feeds into clean, deduplicated tables partitioned by event date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull
from pyspark.sql.types import DateType

from tillworks.feeds import FEEDS, Feed, FeedTables
from tillworks.functions.columns import all_not_null
from tillworks.operators.frames import with_labels, literal_frame, union_all
from tillworks.operators.joins import lookup
from tillworks.session import run_concurrently
from tillworks.sources import folders
from tillworks.sources.tables import KeyedTable


class EventTables:
    """Events in ``<root>/events/<feed>/`` and invalid records in ``<root>/quarantine/<feed>/``.

    Records are deduplicated on all columns except ``ds``, keeping the earliest ``ds``. Loads are
    therefore idempotent and can run in any order, and rerunning an interrupted load completes it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def load(self, feeds: FeedTables, start: date, end: date) -> None:
        """Load records whose ``ds`` is in the range. Only the affected event days are read."""
        landed = {
            feed: df.filter(col("ds").between(start, end)) for feed, df in feeds.items()
        }
        run_concurrently(self.spark, lambda feed: self._load(feed, landed[feed]), FEEDS)

    def events(self, feed: Feed) -> KeyedTable:
        schema = feed.schema.add("ds", DateType()).add("event_day", DateType())
        path = f"{self.root}/events/{feed.name}"
        keys = ["event_day", *feed.fields]
        return KeyedTable(
            self.spark, path, keys, schema=schema, partition_by=["event_day"]
        )

    def quarantined(self, feed: Feed) -> DataFrame:
        """Return the records with a null user ID or event time, including duplicates."""
        schema = feed.schema.add("ds", DateType())
        path = self._quarantine(feed)
        if folders.is_empty(self.spark, path):
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)

    def inventory(self) -> DataFrame:
        """Count events, users, late events and quarantined records per feed and event day."""

        def read_records(feed: Feed) -> DataFrame:
            events = self.events(feed).read().select("event_day", "user_id", "ds")
            quarantined = self.quarantined(feed).select(_event_day(feed))
            return with_labels(
                events.unionByName(quarantined, allowMissingColumns=True),
                feed=feed.name,
            )

        per_day = union_all(map(read_records, FEEDS)).groupBy("feed", "event_day")
        return per_day.agg(
            count("user_id").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            count_if(col("ds") > col("event_day")).alias("n_late"),
            count_if(isnull("user_id")).alias("n_quarantined"),
        )

    def _load(self, feed: Feed, records: DataFrame) -> None:
        is_valid = all_not_null("user_id", feed.time)
        table = self.events(feed)
        invalid_records = records.filter(~is_valid).hint("rebalance", "ds")
        writer = invalid_records.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._quarantine(feed), partitionBy="ds")

        valid_records = records.filter(is_valid).select("*", _event_day(feed))
        events = valid_records.groupBy(*table.keys).agg(F.min("ds").alias("ds"))
        if table.exists():
            event_days = [
                row.event_day
                for row in valid_records.select("event_day").distinct().collect()
            ]
            existing = table.read().filter(col("event_day").isin(event_days))
            existing = existing.withColumnRenamed("ds", "seen")
            already_seen = col("seen") <= col("ds")
            events = lookup(
                events, existing, table.keys, "left_anti", where=already_seen
            )
        table.upsert(events.select(*table.schema.names).hint("rebalance", "event_day"))

    def _quarantine(self, feed: Feed) -> str:
        return f"{self.root}/quarantine/{feed.name}"


def _event_day(feed: Feed) -> Column:
    return col(feed.time).cast("date").alias("event_day")
