"""Serialisation between typed feed rows and the feed service's JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillworks.feeds import Feed
from tillworks.functions import json_text
from tillworks.functions.times import iso_text


def parse_records(body: Column, feed: Feed) -> Column:
    """Parse a JSON array into typed records. Missing or unparseable fields become null."""
    return json_text.parse(body, ArrayType(feed.schema))


def decode_payloads(
    responses: DataFrame, feed: Feed, body_col: str = "body"
) -> DataFrame:
    """Explode a column of JSON bodies into one row per record, with a 1-based ``position``.

    A body that is not an array of objects produces one ``malformed`` row at position 0, so that
    malformed responses can be distinguished from empty ones.
    """
    body = col(body_col)
    records = when(json_text.is_array_of_objects(body), parse_records(body, feed))
    exploded = responses.select(
        "*", posexplode(records.otherwise(array(lit(None)))).alias("_index", "_record")
    )
    is_malformed = isnull("_record")
    return exploded.select(
        *responses.drop(body_col).columns,
        when(is_malformed, 0).otherwise(col("_index") + 1).alias("position"),
        "_record.*",
        is_malformed.alias("malformed"),
    )


def encode_record(feed: Feed, *, whole_seconds: bool = False) -> Column:
    """Serialise a feed row as a compact JSON object, including null fields."""
    event_time = iso_text(col(feed.time), whole_seconds=whole_seconds).alias(feed.time)
    record = struct(
        *(event_time if name == feed.time else name for name in feed.fields)
    )
    return to_json(record, {"ignoreNullFields": "false"})
