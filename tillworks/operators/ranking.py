"""Global and per-group top-k selection, and deduplication by key.

Filtering on ``row_number`` lets Spark also apply the limit before the shuffle, so each map task
emits only its own top rows per group. However skewed a key is, its reduce task receives at most
``k`` of its rows from each map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from tillworks.functions.columns import named


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the columns."""
    return [asc_nulls_last(named(name)) for name in columns]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, with their row number in a leading ``position`` column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``rank_col``."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, position).filter(col(rank_col) <= k)


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order_by``.

    Unlike ``dropDuplicates``, the retained row does not depend on partitioning or task retries.
    """
    return top_per_group(df, keys, order_by, 1, "_copy").drop("_copy")
