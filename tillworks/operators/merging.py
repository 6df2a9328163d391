"""Helpers for selecting the incoming rows to upsert into an existing table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, isnull, struct

from tillworks.operators.ranking import dedup_by_key
from tillworks.session import get_size_in_bytes

REPLACED = "_replaced"
# Size in bytes of a row containing a single numeric key.
_KEY_BYTES = 16


def find_upserts(
    existing: DataFrame, incoming: DataFrame, key: str, precedence: Column
) -> DataFrame:
    """Return the incoming rows that insert a new key or replace an existing row.

    For each key the row with the lowest ``precedence`` is chosen, and ties keep the existing row.
    The replaced row is included as the `REPLACED` struct, which is null for a new key. Since only
    precedence matters, incoming rows can safely arrive out of order or be replayed.
    """
    deduplicated = dedup_by_key(
        incoming.withColumn("_rank", precedence), [key], [asc("_rank")]
    )
    existing_matches = filter_by_incoming_keys(existing, incoming, key).select(
        key, precedence.alias("_stored_rank"), struct("*").alias(REPLACED)
    )
    return (
        deduplicated.join(existing_matches, key, "left")
        .filter(isnull(REPLACED) | (col("_rank") < col("_stored_rank")))
        .drop("_rank", "_stored_rank")
    )


def filter_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the existing rows whose key appears in ``incoming``.

    The incoming key range is pushed down to the file scan. IDs increase over time, so a batch of
    recent rows skips older row groups. If there are too many keys to broadcast, a shuffled hash
    join is used, because a sort-merge join would have to sort all the existing rows in range.
    """
    min_key, max_key, n_keys = incoming.agg(F.min(key), F.max(key), count(key)).first()
    in_range = existing.filter(col(key).between(min_key, max_key))
    incoming_keys = incoming.select(key).distinct()
    broadcast_threshold = get_size_in_bytes(
        existing.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if n_keys * _KEY_BYTES > broadcast_threshold:
        incoming_keys = incoming_keys.hint("shuffle_hash")
    return in_range.join(incoming_keys, key, "left_semi")
