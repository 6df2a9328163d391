"""Spark session setup for the CLI, with helpers to read config and run actions concurrently."""

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run or micro-batch compiles more than the default 100 classes and would thrash the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a skewed
    # partition from adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillworks").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_in_bytes(spark: SparkSession, config_key: str) -> int:
    """Read a size setting such as ``10MB`` or ``-1`` and convert it to bytes."""
    config_value = spark.conf.get(config_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", config_value).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, so straggler tasks do not idle the cluster.

    All actions run to completion before the first failure, if any, is raised.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {item: pool.submit(inherit_session(action), item) for item in items}
    return {item: future.result() for item, future in futures.items()}
