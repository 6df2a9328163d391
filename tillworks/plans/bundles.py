"""Bundles: JSON documents that hold a day's three feeds, unchanged, as three arrays."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tillworks.clickstream.payloads import encode_record
from tillworks.feeds import FEEDS, Feed, FeedTables
from tillworks.operators.frames import literal_frame, union_all
from tillworks.operators.joins import lookup
from tillworks.sources import json_files

RECORDS_PER_DOCUMENT = 10_000
# Each day is split into slices of roughly this many records, and each task processes a few slices.
RECORDS_PER_SLICE, SLICES_PER_TASK = 50_000, 3

SCHEMA = StructType(
    [StructField(feed.bundle_key, ArrayType(feed.schema)) for feed in FEEDS]
)


def bundle_records(feeds: FeedTables, size: int = RECORDS_PER_DOCUMENT) -> DataFrame:
    """Group each day's records into documents of at most ``size`` records, as ``ds, json`` rows.

    A small day stays in one partition. A large day is sliced by record hash, and rebalancing
    further splits slices skewed by duplicates. Records are then numbered within each partition and
    chunked into documents. The number of tasks scales with the record count.
    """
    records = union_all(
        df.select(
            "ds", lit(feed.bundle_key).alias("key"), encode_record(feed).alias("record")
        )
        for feed, df in feeds.items()
    )
    spark = records.sparkSession
    slice_size = max(size, RECORDS_PER_SLICE)
    # Safe to collect and broadcast: there is only one row per calendar day.
    slice_counts = records.groupBy("ds").agg(
        ceil(count("*") / slice_size).alias("n_slices")
    )
    count_rows = slice_counts.collect()
    n_tasks = sum(row.n_slices for row in count_rows) // SLICES_PER_TASK
    sliced = lookup(
        records,
        broadcast(literal_frame(spark, count_rows, slice_counts.schema)),
        ["ds"],
    ).select(*records.columns, pmod(xxhash64("record"), "n_slices").alias("slice"))
    # A window on the slice alone would reuse the rebalance shuffle and prevent skew splitting.
    partition_key = struct("ds", "slice", spark_partition_id().alias("task"))
    partitioned = (
        sliced.hint("rebalance", "ds", "slice")
        .select(partition_key.alias("part"), "key", "record")
        .repartition(max(n_tasks, 1), "part")
    )
    row_index = row_number().over(Window.partitionBy("part").orderBy("key")) - 1

    def encode_array_field(key: str) -> Column:
        feed_records = collect_list(when(col("key") == key, col("record")))
        return concat(lit(f'"{key}":['), array_join(feed_records, ","), lit("]"))

    document = concat(
        lit("{"), concat_ws(",", *map(encode_array_field, SCHEMA.names)), lit("}")
    )
    numbered = partitioned.withColumn("number", floor(row_index / size))
    return (
        numbered.groupBy("part", "number")
        .agg(document.alias("json"))
        .select("part.ds", "json")
    )


class BundleStore:
    """Storage for bundles, one document per line under ``<root>/bundles/ds=<day>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/bundles"

    def write(self, feeds: FeedTables, size: int = RECORDS_PER_DOCUMENT) -> None:
        """Overwrite the bundle for every day that has a record in any feed."""
        json_files.replace_partitions(
            bundle_records(feeds, size), self.folder, ["ds"], rebalance=False
        )

    def withdraw(self, days: Collection[date]) -> None:
        """Clear any existing bundles for the given days."""
        existing_days = json_files.list_partition_days(self.spark, self.folder)
        if blank_rows := [(day, "") for day in existing_days if day in days]:
            blank_df = literal_frame(self.spark, blank_rows, "ds date, json string")
            json_files.replace_partitions(blank_df, self.folder, ["ds"])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read one row per document, with its three typed arrays and ``ds``."""
        return json_files.read_daily_lines(self.spark, self.folder, SCHEMA, days)

    def sizes(self, days: Collection[date]) -> DataFrame:
        """Count records per feed (``n_logins``, ``n_views``, etc.) for each given day with a bundle."""
        count_exprs = (
            F.sum(F.size(feed.bundle_key)).alias(f"n_{feed.name}") for feed in FEEDS
        )
        pruned_schema = StructType(
            [StructField(key, ArrayType(StructType())) for key in SCHEMA.names]
        )
        documents = json_files.read_daily_lines(
            self.spark, self.folder, pruned_schema, days
        )
        return documents.groupBy("ds").agg(*count_exprs)

    def inventory(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the record count, distinct user count and event time range per day and array."""

        def build_events_struct(feed: Feed) -> Column:
            array = col(feed.bundle_key)
            pairs = arrays_zip(
                array["user_id"].alias("user_id"), array[feed.time].alias("time")
            )
            return struct(
                lit(feed.bundle_key).alias("array_name"), pairs.alias("events")
            )

        return (
            self.read(days)
            .select("ds", inline(F.array(*map(build_events_struct, FEEDS))))
            .select("ds", "array_name", explode_outer("events").alias("event"))
            .groupBy("ds", "array_name")
            .agg(
                count("event").alias("n_records"),
                count_distinct("event.user_id").alias("n_users"),
                F.min("event.time").alias("first_time"),
                F.max("event.time").alias("last_time"),
            )
        )
