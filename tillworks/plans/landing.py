"""Landing zone for raw JSON, partitioned by feed and day so that single days can be overwritten."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillworks.clickstream.payloads import encode_record
from tillworks.feeds import FEEDS, Feed, FeedTables
from tillworks.functions.json_text import to_single_line
from tillworks.operators.frames import with_labels, union_all
from tillworks.session import run_concurrently
from tillworks.sources import json_files
from tillworks.sources.feed_service import Attempts
from tillworks.sources.tables import KeyedTable

_PARTITION_COLUMNS = ["feed", "ds"]


class LandingZone:
    """JSON lines under ``<root>/landed/feed=<feed>/ds=<day>/``, with a load receipt per partition.

    Each response is stored as received, including unknown fields, as a single-line array. An empty
    response is written as ``[]``, so it still overwrites its partition. Receipts are written after
    the data. If a job is interrupted between the two writes, rerunning it completes both.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/landed"
        self.receipts = KeyedTable(spark, f"{root}/receipts", _PARTITION_COLUMNS)

    def land_records(self, feeds: FeedTables) -> None:
        """Overwrite the partitions present in the typed tables. Their receipts get a null ``run_no``."""
        lines = union_all(
            with_labels(
                records.select("ds", encode_record(feed).alias("json")), feed=feed.name
            )
            for feed, records in feeds.items()
        )
        json_files.replace_partitions(lines, self.folder, _PARTITION_COLUMNS)
        null_run_no = lit(None).cast("int")
        self.receipts.upsert(
            lines.select(*_PARTITION_COLUMNS)
            .distinct()
            .withColumn("run_no", null_run_no)
        )

    def land_answers(self, attempts: Attempts) -> None:
        """Overwrite each partition with its latest successful response, skipping those with none."""
        lines = attempts.answers(latest=True).withColumn(
            "json", to_single_line(col("body"))
        )
        json_files.replace_partitions(lines, self.folder, _PARTITION_COLUMNS)
        self.receipts.upsert(attempts.chosen(latest=True))

    def read(self, feed: Feed, days: Collection[date] | None = None) -> DataFrame:
        """Read a feed's typed records, optionally restricted to ``days``."""
        path = f"{self.folder}/feed={feed.name}"
        return json_files.read_daily_lines(self.spark, path, feed.schema, days)

    def read_all(self, days: Collection[date] | None = None) -> FeedTables:
        tables = run_concurrently(self.spark, lambda feed: self.read(feed, days), FEEDS)
        return FeedTables(*tables.values())

    def inventory(self) -> DataFrame:
        """Return the source run, record count and distinct user count per landed feed and day."""
        records = union_all(
            with_labels(df.select("ds", "user_id"), feed=feed.name)
            for feed, df in self.read_all().items()
        )
        counts = records.groupBy(*_PARTITION_COLUMNS).agg(
            count("*").alias("n_records"), count_distinct("user_id").alias("n_users")
        )
        return (
            self.receipts.read()
            .join(counts, _PARTITION_COLUMNS, "left")
            .fillna(0, ["n_records", "n_users"])
        )
