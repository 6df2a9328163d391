"""Helpers for running this package's Arrow code in Spark tasks on size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.session import shuffle_partitions
from tillworks.sources.folders import hadoop_path
from tillworks.sources.scratch import ScratchFolder

Batches = Iterator[pa.RecordBatch]

# Processing a slice of texts takes roughly 20 times its size in memory.
SLICE_BYTES, SLICE_ROWS = 4 * 2**20, 4096


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns in schema order."""
    ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_with_schema, schema)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Spread small, compute-heavy rows over a fixed partition count that Spark won't coalesce."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute the package source to the executors so they don't need it installed."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(archive, "w") as zf:
        for source in package_dir.rglob("*.py"):
            zf.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{ScratchFolder(spark).path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    stream.write(archive.getvalue())
    stream.close()
    context.addPyFile(file_system.makeQualified(jvm_path).toString())


def split_batches(batches: Batches, column: str) -> Batches:
    """Split batches into slices of at most `SLICE_ROWS` rows and `SLICE_BYTES` of ``column``.

    A value that exceeds the byte limit gets its own slice.
    """
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        start = 0
        while start < len(batch):
            max_end = (
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right") - 1
            )
            end = min(max(max_end, start + 1), start + SLICE_ROWS)
            yield batch.slice(start, end - start)
            start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``items`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
