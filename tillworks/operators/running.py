"""Running totals and previous values over groups of any size.

A window function sorts each group in a single task. To avoid that, groups are split into
consecutive blocks. Each block is its own window partition, and a second window over one summary
row per block carries the totals forward across blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    isnotnull,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.sources.scratch import materialize

BLOCK = "_block"


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows into blocks of similar size and add the partition ID as `BLOCK`.

    Use this when the data has no natural block boundaries. Spark picks the boundaries by sampling,
    so the result is materialized to ensure that all downstream reads see the same ones.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add columns that aggregate over the preceding rows in each row's group.

    Args:
        df: input with a `BLOCK` column that is non-decreasing in ``order_by``, or null for all
            rows of a group that needs no splitting. The column is dropped from the result.
        keys: non-null grouping columns. If empty, the whole DataFrame is one group.
        order_by: columns that define a total order within each group.
        sums: output names mapped to expressions to sum over the preceding rows, 0 if none.
        lasts: output names mapped to expressions whose last preceding non-null value is taken.
        descending: whether to process each group in descending order.
    """
    sums, lasts = sums or {}, lasts or {}
    direction, last_by = (desc, min_by) if descending else (asc, max_by)
    preceding_blocks = _preceding_window(keys, [direction(BLOCK)])
    preceding_rows = _preceding_window(
        [*keys, BLOCK], [direction(name) for name in order_by]
    )

    block_aggs, carry_exprs, output_cols = [], [], {}
    for name, value in sums.items():
        carry_col = f"_carried_{name}"
        block_aggs.append(F.sum(value).alias(carry_col))
        carry_exprs.append(F.sum(carry_col).over(preceding_blocks).alias(carry_col))
        output_cols[name] = coalesce_zero(carry_col) + coalesce_zero(
            F.sum(value).over(preceding_rows)
        )
    for name, value in lasts.items():
        carry_col = f"_carried_{name}"
        block_aggs.append(
            last_by(value, when(value.isNotNull(), struct(*order_by))).alias(carry_col)
        )
        carry_exprs.append(
            last(carry_col, ignorenulls=True).over(preceding_blocks).alias(carry_col)
        )
        output_cols[name] = coalesce(
            last(value, ignorenulls=True).over(preceding_rows), carry_col
        )

    blocks = df.filter(isnotnull(BLOCK)).groupBy(*keys, BLOCK)
    carry_values = blocks.agg(*block_aggs).select(*keys, BLOCK, *carry_exprs)
    return (
        df.join(carry_values, [*keys, BLOCK], "left")
        .withColumns(output_cols)
        .drop(BLOCK, *(f"_carried_{name}" for name in output_cols))
    )


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
