"""Historical snapshots of all-feeds extracts, partitioned by run timestamp."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.clickstream.envelopes import record_counts
from tillworks.feeds import FEEDS
from tillworks.functions import json_text
from tillworks.functions.times import snapshot_label
from tillworks.operators.frames import literal_frame
from tillworks.sources import folders, json_files


def build_snapshot_request(
    spark: SparkSession, start: date | None, end: date | None, limit: int | None
) -> DataFrame:
    """Build an all-feeds request with the current UTC time. None values use the service defaults."""
    request = (datetime.now(UTC).replace(tzinfo=None), start, end, limit)
    schema = "run_at timestamp_ntz, start_date date, end_date date, row_limit int"
    return literal_frame(spark, [request], schema)


def save_snapshots(envelopes: DataFrame, root: str) -> DataFrame:
    """Write each complete ``body`` under ``<root>/snapshots/snapshot=<run_at>/``.

    Bodies that are not JSON objects are rejected. Saving a run again overwrites only its partition.
    Returns the saved and rejected envelope counts and the stored record counts for each run.
    """
    body = col("body")
    labeled = envelopes.select(snapshot_label(col("run_at")).alias("snapshot"), body)
    json_lines = labeled.filter(json_text.is_object(body)).withColumn(
        "json", json_text.to_single_line(body)
    )
    json_files.replace_partitions(json_lines, f"{root}/snapshots", ["snapshot"])

    feed_count_columns = [f"n_{feed.name}" for feed in FEEDS]
    spark = envelopes.sparkSession
    input_counts = labeled.groupBy("snapshot").count().collect()
    saved_counts = (
        record_counts(
            read_snapshots(spark, root, [row.snapshot for row in input_counts])
        )
        .groupBy("snapshot")
        .agg(
            count("*").alias("n_saved"),
            *(F.sum(name).alias(name) for name in feed_count_columns),
        )
    )
    n_rejected = (col("count") - col("n_saved")).alias("n_rejected")
    return (
        literal_frame(spark, input_counts, "snapshot string, count bigint")
        .join(saved_counts, "snapshot", "left")
        .fillna(0)
        .select("snapshot", "n_saved", n_rejected, *feed_count_columns)
    )


def read_snapshots(
    spark: SparkSession, root: str, labels: Collection[str] | None = None
) -> DataFrame:
    """Read the ``body`` and ``snapshot`` of stored envelopes, optionally filtered by label."""
    base_path = f"{root}/snapshots"
    schema = "body string, snapshot string"
    paths = (
        [base_path]
        if labels is None
        else [f"{base_path}/snapshot={label}" for label in labels]
    )
    if not (paths := [path for path in paths if not folders.is_empty(spark, path)]):
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).option("basePath", base_path).text(paths)
