"""Hot key detection, so that only keys too large for one task incur the cost of splitting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
    xxhash64,
)

from tillworks.session import shuffle_partitions

# A key is hot if its rows alone would fill a shuffle partition. For this check the partition count
# is clamped to this range, so the upper bound also caps the number of hot keys.
FEWEST_PARTITIONS, MOST_PARTITIONS = 100, 20_000
# Hot keys are split into buckets sized so that about this many fill a partition.
PARTS_PER_PARTITION = 8
# Maximum number of intermediate sketches in the final merge of `frequent_items`.
MERGE_GROUPS = 512


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns. Falsy if there are none.

    Attributes:
        parts: maps the 64-bit hash of each hot value to the number of buckets to split it into.
    """

    keys: Sequence[str]
    parts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.parts))

    def n_parts(self) -> Column:
        """Return the number of buckets for each row's key, or 1 if the key is not hot."""
        bucket_counts = map_from_arrays(
            lit(list(self.parts)), lit(list(self.parts.values()))
        )
        return when(self.is_hot(), bucket_counts[xxhash64(*self.keys)]).otherwise(1)


class HotKeyDetector:
    """Detects hot values for multiple keys of a DataFrame in a single scan, run on first use.

    Counts are estimated with fixed-size frequent-items sketches. An inaccurate estimate can hurt
    performance, but never changes an operator's result.
    """

    def __init__(self, frame: DataFrame, *keys: Sequence[str]):
        self.frame = frame
        self.keys = [list(key) for key in keys]

    def hot(self, key: Sequence[str]) -> HotKeys:
        return HotKeys(key, self._parts[self.keys.index(list(key))])

    @cached_property
    def _parts(self) -> list[dict[int, int]]:
        n_partitions = max(
            shuffle_partitions(self.frame.sparkSession), FEWEST_PARTITIONS
        )
        max_hot_keys = min(n_partitions, MOST_PARTITIONS)
        key_hashes = [xxhash64(*key) for key in self.keys]
        bucket_counts = [{} for _ in self.keys]
        for *top_items_per_key, n_rows in _commonest(
            self.frame, key_hashes, max_hot_keys, 10 * max_hot_keys
        ).collect():
            rows_per_bucket = n_rows / (n_partitions * PARTS_PER_PARTITION)
            bucket_counts = [
                {
                    item: math.ceil(n / rows_per_bucket)
                    for item, n in top_items
                    if n * max_hot_keys >= n_rows
                }
                for top_items in top_items_per_key
            ]
        return bucket_counts


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Run a `HotKeyDetector` for the single key made up of the given columns."""
    return HotKeyDetector(frame, keys).hot(keys)


def frequent_items(frame: DataFrame, item: Column, k: int, tracked: int) -> DataFrame:
    """Return the ``k`` most frequent values as ``item``, estimated ``count`` and total ``n_rows``.

    The error in each count is less than ``4 * n_rows / tracked``.
    """
    summary = _commonest(frame, [item], k, tracked).toDF("top", "n_rows")
    return summary.select(inline("top"), "n_rows")


def _commonest(
    frame: DataFrame, items: Sequence[Column], k: int, tracked: int
) -> DataFrame:
    """Return one row with an approximate top-``k`` array per expression, then the row count.

    Empty input produces no rows. Per-task sketches are merged in two stages, because a large scan
    produces too many for a single task to read.
    """
    sketch_size = lit(tracked)
    sketch_cols = [f"sketch_{i}" for i in range(len(items))]
    sketches = (
        call_function("approx_top_k_accumulate", item, sketch_size) for item in items
    )
    partial_sketches = frame.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        *sketches, count("*")
    )
    merged = (
        call_function("approx_top_k_combine", col(name), sketch_size)
        for name in sketch_cols
    )
    estimates = (
        call_function("approx_top_k_estimate", sketch, lit(k)) for sketch in merged
    )
    # Group by a constant so that empty input yields no rows rather than a sketch of unknown type.
    global_group = partial_sketches.toDF("group", *sketch_cols, "n_rows").groupBy(
        lit(True).alias("whole")
    )
    return global_group.agg(*estimates, F.sum("n_rows")).drop("whole")
