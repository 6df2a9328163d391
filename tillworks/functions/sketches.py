"""Mergeable sketches for approximate distinct counts in fixed memory."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

# HyperLogLog with 2**14 registers: about 8 KB, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(col_name: str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of a non-null column of any type."""
    return hll_sketch_agg(xxhash64(col_name), HLL_LG_CONFIG_K)


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate function: merge a column of sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))
