"""Helpers for building and combining DataFrames and exploding ranges into rows."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.functions.columns import named
from tillworks.session import shuffle_partitions

# Maximum number of rows that `explode_range` generates from a single chunk of a range.
RANGE_CHUNK_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify this DataFrame's rows in a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    piece: int = RANGE_CHUNK_SIZE,
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, as ``output_col``.

    Ranges are split into chunks of size ``piece`` and shuffled before being exploded, so a very
    long range is distributed across tasks. A range with ``end < start`` produces no rows.
    """
    start = start.cast("bigint")
    end = end.cast("bigint")
    chunk_starts = sequence(start, end, lit(piece).cast("bigint"))
    chunks = df.where(start <= end).withColumn("_from", explode(chunk_starts))
    chunk_values = sequence("_from", least(col("_from") + (piece - 1), end))
    # Chunks are tiny until exploded. An explicit partition count stops AQE from coalescing them.
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *map(named, chunks.columns)
    )
    return repartitioned.withColumn(output_col, explode(chunk_values)).drop("_from")


def build_date_spine(df: DataFrame, day: str) -> DataFrame:
    """Return one row per calendar day from the minimum to the maximum of the ``day`` column."""
    bounds = df.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    return bounds.select(explode(sequence("first", "last")).alias(day))


def day_range(df: DataFrame, day: str = "ds") -> tuple[date, date]:
    """Return the min and max of ``day``, or an empty range (end < start) if there are no rows."""
    start, end = df.agg(F.min(day), F.max(day)).first()
    return (start, end) if start else (date(1970, 1, 2), date(1970, 1, 1))


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
