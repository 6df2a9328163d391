"""Parse envelopes: JSON documents that contain all three feeds as top-level arrays.

The views array is named ``product_page_users`` in service responses and ``product_users`` in
bundles. Both keys are supported. A ``body`` that is not a valid JSON object yields no records.
All other columns of an envelope DataFrame identify the document and are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    inline,
    isnotnull,
    json_array_length,
    json_object_keys,
    lit,
    map_values,
    max_by,
    posexplode,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillworks.feeds import FEEDS, Feed, FeedTables
from tillworks.functions import json_text
from tillworks.functions.columns import coalesce_zero
from tillworks.sources.scratch import materialize

# Matches the start of a JSON string that could be mistaken for an object once decoded.
_OBJECT_LIKE_STRING_PATTERN = r'"(?:\{|\\u007[bB])'


def explode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per feed record: ``source_key, position, feed, record``.

    ``record`` is JSON text. Non-object elements are dropped but still count toward ``position``.
    When parsed as text, an object is indistinguishable from a string containing one, so the rare
    documents with such strings are parsed a second time with their strings marked.
    """
    body = col("body")
    id_columns = envelopes.drop("body").columns
    feeds_by_key = {key: feed for feed in FEEDS for key in feed.envelope_keys}
    marked = when(body.rlike(_OBJECT_LIKE_STRING_PATTERN), json_text.mark_strings(body))
    plain = _parse_arrays(body, feeds_by_key).alias("plain")
    marked = (
        _parse_arrays(marked, [f" {key}" for key in feeds_by_key])
        .cast(_arrays_schema(feeds_by_key))
        .alias("marked")
    )
    parsed = envelopes.filter(json_text.is_object(body)).select(
        *id_columns, plain, marked
    )
    feed_structs = (
        struct(
            lit(key).alias("source_key"),
            lit(feed.name).alias("feed"),
            zip_with(
                f"plain.{key}",
                coalesce(f"marked.{key}", f"plain.{key}"),
                _object_or_null,
            ).alias("records"),
        )
        for key, feed in feeds_by_key.items()
    )
    return (
        parsed.select(*id_columns, inline(array(*feed_structs)))
        .select("*", posexplode("records").alias("index", "record"))
        .filter(isnotnull("record"))
        .withColumn("position", col("index") + 1)
        .select(*id_columns, "source_key", "position", "feed", "record")
    )


def parse_feed_tables(envelopes: DataFrame) -> FeedTables:
    """Return one table per feed, with its parsed fields and the `explode_envelopes` metadata.

    Records are materialized first so the documents are parsed once for all three tables.
    """
    records = materialize(explode_envelopes(envelopes))

    def parse_feed(feed: Feed) -> DataFrame:
        feed_records = records.filter(col("feed") == feed.name)
        fields = json_text.parse(col("record"), feed.schema)
        return (
            feed_records.withColumn("record", fields)
            .select("*", "record.*")
            .drop("record")
        )

    return FeedTables(*map(parse_feed, FEEDS))


def record_counts(envelopes: DataFrame) -> DataFrame:
    """Replace ``body`` with its array lengths: ``n_logins``, ``n_views`` and ``n_checkouts``."""
    keys = [key for feed in FEEDS for key in feed.envelope_keys]
    counts = {
        f"n_{feed.name}": sum(
            coalesce_zero(array_size(f"body.{key}")) for key in feed.envelope_keys
        )
        for feed in FEEDS
    }
    parsed = envelopes.withColumn("body", _parse_arrays(col("body"), keys))
    return parsed.withColumns(counts).drop("body")


def count_records_by_key(envelopes: DataFrame) -> DataFrame:
    """Return the array length for every top-level key of each envelope, or null for non-arrays."""
    body = col("body")
    id_columns = envelopes.drop("body").columns
    values = map_values(
        json_text.parse(json_text.mark_strings(body), "map<string, string>")
    )
    members = arrays_zip(json_object_keys(body).alias("key"), values.alias("value"))
    exploded = envelopes.filter(json_text.is_object(body)).select(
        *id_columns, posexplode(members).alias("index", "member")
    )
    value = col("member.value")
    length = when(value.startswith("["), json_array_length(value)).cast("bigint")
    last_occurrence_length = max_by(length, "index").alias("n_records")
    grouped = exploded.groupBy(*id_columns, col("member.key").alias("key_name"))
    return grouped.agg(last_occurrence_length)


def _parse_arrays(body: Column, keys: Sequence[str]) -> Column:
    """Parse each key's value as an array of JSON text, or null if it is not an array."""
    return json_text.parse(body, _arrays_schema(keys))


def _arrays_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, ArrayType(StringType())) for key in keys])


def _object_or_null(element: Column, marked: Column) -> Column:
    return when(marked.startswith("{"), element)
