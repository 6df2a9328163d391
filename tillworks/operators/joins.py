"""Joins between a large, possibly skewed fact table and a lookup table with few rows per key.

``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and the fact table's columns come
first. Spark broadcasts the lookup table if it is within the session's broadcast threshold. These
joins never force a broadcast; they handle skew when the lookup table exceeds that threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, explode, lit, pmod, sequence

from tillworks.functions.columns import all_of, named
from tillworks.operators.skew import HotKeyDetector
from tillworks.session import get_size_in_bytes
from tillworks.sources.folders import input_size_exceeds


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    by: Column | str,
    like: DataFrame | HotKeyDetector | None = None,
) -> DataFrame:
    """Equi-join on ``join_key``, salting hot keys to distribute their rows across tasks.

    Only a hot key's few rows in ``lookup`` are replicated for each salt value. Without hot keys
    this falls back to a plain join, which reuses the existing partitioning of both sides.

    Args:
        by: a column or expression that is hashed to derive the salt. It should vary within a key.
        like: a DataFrame with the same key distribution as ``facts`` that is cheaper to scan,
            such as the same table before deduplication, or a `HotKeyDetector` shared across joins.
    """
    fact_columns = facts.columns
    broadcast_threshold = get_size_in_bytes(
        facts.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    key_types_match = dict(facts.dtypes)[join_key] == dict(lookup.dtypes)[join_key]
    salting_may_help = key_types_match and input_size_exceeds(
        lookup, broadcast_threshold
    )
    detector = (
        like
        if isinstance(like, HotKeyDetector)
        else HotKeyDetector(facts if like is None else like, [join_key])
    )
    if salting_may_help and (hot_keys := detector.hot([join_key])):
        n_salts = hot_keys.n_parts()
        facts = facts.withColumn("_salt", pmod(F.hash(by), n_salts))
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        joined = facts.join(lookup, [join_key, "_salt"], how).drop("_salt")
    else:
        joined = facts.join(lookup, join_key, how)
    return joined.select(*map(named, dict.fromkeys(fact_columns + joined.columns)))


def lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Join with null-safe equality, leaving skew handling to adaptive query execution (AQE).

    AQE splits a skewed partition only if the join has its own shuffle on both sides, which a plain
    equi-join next to a deduplication or aggregation on the same key does not. The null-safe
    comparison forces those shuffles. This needs no upfront scan, and can also split identical
    rows across tasks. ``where`` is an additional join condition.
    """
    aliases = {key: f"_other_{key}" for key in join_keys}
    keys_match = all_of(equal_null(key, alias) for key, alias in aliases.items())
    condition = keys_match if where is None else keys_match & where
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
