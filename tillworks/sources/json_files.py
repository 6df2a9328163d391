"""Readers and writers for JSON files partitioned by date or another key."""

import re
from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.types import ArrayType, DateType, StructField, StructType

from tillworks.functions import json_text
from tillworks.operators.frames import literal_frame
from tillworks.sources import folders

_DAY_ENTRY_PATTERN = r"(?:ds=)?(\d{4}-\d\d-\d\d)(?:\.json)?"
_DS_FIELD = StructField("ds", DateType())
_MALFORMED_MESSAGE = "Not a JSON array of objects: "


def days_in_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def replace_partitions(
    df: DataFrame, folder: str, keys: Sequence[str], *, rebalance: bool = True
) -> None:
    """Write the ``json`` column as JSON Lines, overwriting only the partitions present in ``df``.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    df = df.select(*keys, "json")
    writer = (df.hint("rebalance", *keys) if rebalance else df).write.partitionBy(*keys)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(folder)


def list_partition_days(spark: SparkSession, folder: str) -> list[date]:
    """List the dates of the ``ds=`` partitions in a directory."""
    names = folders.children(spark, folder)
    return [date.fromisoformat(name[3:]) for name in names if name.startswith("ds=")]


def read_daily_lines(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read the ``ds`` partitions written by `replace_partitions`, optionally limited to ``days``.

    Missing partitions are skipped. Each line is a record or an array of records. Fields that do
    not match the schema's type are read as null.
    """
    schema = StructType([*schema, _DS_FIELD])
    selected = [
        day for day in list_partition_days(spark, folder) if days is None or day in days
    ]
    if not selected:
        return literal_frame(spark, [], schema)
    reader = spark.read.schema(schema).options(
        basePath=folder, **json_text.STRICT_JSON_OPTIONS
    )
    return reader.json([f"{folder}/ds={day}" for day in selected])


def read_documents(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Read each file under the paths as one row with its ``path`` and full ``body``."""
    df = spark.read.text(list(paths), wholetext=True, recursiveFileLookup=True)
    return df.select(
        col("_metadata.file_path").alias("path"), col("value").alias("body")
    )


def list_daily_paths(
    spark: SparkSession, folder: str | None, days: Collection[date]
) -> dict[str, date]:
    """Map each file or non-empty directory named after one of ``days`` to its date."""
    days_by_iso = {day.isoformat(): day for day in days}
    names = folders.children(spark, folder) if folder and folder.strip() else []
    matches = filter(None, (re.fullmatch(_DAY_ENTRY_PATTERN, name) for name in names))
    paths = {
        f"{folder}/{m[0]}": days_by_iso[m[1]] for m in matches if m[1] in days_by_iso
    }
    return {
        path: day for path, day in paths.items() if not folders.is_empty(spark, path)
    }


def read_daily_arrays(
    spark: SparkSession,
    folder: str | None,
    schema: StructType,
    start: date,
    end: date,
    *,
    strict: bool = True,
) -> DataFrame:
    """Read files that each contain one JSON array of records, deriving ``ds`` from the path.

    A day is stored as a file ``2025-11-03.json``, or as a directory ``2025-11-03`` or
    ``ds=2025-11-03``. Each file is read by a single task, so large days should be split into many
    files. A missing day raises if ``strict`` and is skipped otherwise. A malformed file always
    raises.
    """
    days = days_in_range(start, end)
    paths = list_daily_paths(spark, folder, days)
    if strict and (missing_days := sorted(set(days) - set(paths.values()))):
        raise FileNotFoundError(
            f"No file in {folder!r} for {', '.join(map(str, missing_days))}"
        )
    if not paths:
        return literal_frame(spark, [], StructType([*schema, _DS_FIELD]))

    files_df = read_documents(spark, paths)
    if (
        n_empty := folders.count_files(files_df)
        - folders.file_lengths(spark, paths).count()
    ):
        raise ValueError(f"{_MALFORMED_MESSAGE}{n_empty} empty files in {folder!r}")
    body, path = col("body"), col("path")
    malformed_error = raise_error(concat(lit(_MALFORMED_MESSAGE), path))
    valid_body = when(json_text.is_array_of_objects(body), body).otherwise(
        malformed_error
    )
    day = regexp_extract(path, rf".*/{_DAY_ENTRY_PATTERN}(?:/[^/]+)?\z", 1).cast("date")
    return files_df.select(
        inline(from_json(valid_body, ArrayType(schema))), day.alias("ds")
    )
