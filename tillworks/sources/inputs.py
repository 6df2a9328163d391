"""The shop's input tables: one Parquet file or directory each, read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from tillworks.entities import CUSTOMERS, ENTITIES, ORDERS, Entity
from tillworks.feeds import FEEDS, Feed, FeedTables

SCHEMAS: dict[str, StructType | str] = {
    **{f"raw_{entity.name}": entity.raw_schema for entity in ENTITIES},
    **{f"feed_{feed.name}": feed.schema.add("ds", DateType()) for feed in FEEDS},
    "order_updates": ORDERS.raw_schema.add("delivered_on", DateType()),
    "customer_updates": CUSTOMERS.raw_schema.add("delivered_on", DateType()),
    "csv_files": (
        "file_id bigint, batch_id bigint, entity string, arrived_at timestamp_ntz, content string"
    ),
    "feed_responses": (
        "response_id bigint, feed string, ds date, run_no int, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "feed_envelopes": (
        "envelope_id bigint, run_at timestamp_ntz, start_date date, end_date date, "
        "row_limit int, body string"
    ),
}

# Maximum input size per micro-batch, so that a backlog is processed in checkpointed increments.
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory that stores each table in `SCHEMAS` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name. The explicit schema avoids a job to read the Parquet footers."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw table."""
        return self.table(f"raw_{entity.name}")

    def all_raw(self) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in ENTITIES}

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's landed records, including the ``ds`` column."""
        return self.table(f"feed_{feed.name}")

    def all_feeds(self) -> FeedTables:
        return FeedTables(*(self.feed(feed) for feed in FEEDS))

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a stream that also picks up newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The streaming file source accepts a single file only as a glob, hence the braces.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
