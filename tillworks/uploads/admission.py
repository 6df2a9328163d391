"""Pre-load checks: an upload needs all four files, each compatible with its bronze schema."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
    try_element_at,
    when,
)

from tillworks.entities import ENTITIES
from tillworks.functions import csv_text
from tillworks.functions.columns import all_of, concat_matching_names
from tillworks.functions.times import seconds_interval
from tillworks.uploads.parsing import infer_types

# How long a run waits for the rest of an upload after its first file arrives.
WAIT_SECONDS = 300


def check_readiness(files: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Return each upload's missing entities and the time by which all four files had arrived.

    ``status`` is ``incomplete``, ``late`` or ``ready``. File contents are not read.
    """
    arrival_times = {
        name: F.min(when(col("entity") == name, col("arrived_at")))
        for name in sorted(entity.name for entity in ENTITIES)
    }
    is_complete = all_of(
        arrived_at.isNotNull() for arrived_at in arrival_times.values()
    )
    ready_at = when(is_complete, greatest(*arrival_times.values()))
    is_late = ready_at > F.min("arrived_at") + seconds_interval(wait_seconds)
    return files.groupBy("batch_id").agg(
        count("*").alias("n_files"),
        concat_matching_names(
            {name: arrived_at.isNull() for name, arrived_at in arrival_times.items()}
        ).alias("missing"),
        ready_at.alias("ready_at"),
        when(~is_complete, "incomplete")
        .when(is_late, "late")
        .otherwise("ready")
        .alias("status"),
    )


def check_schema(files: DataFrame) -> DataFrame:
    """Report each file's added, missing and retyped columns relative to its entity's schema.

    Bronze schemas are fixed: missing columns can be filled with nulls, but files with added or
    retyped columns, or without a header, are rejected.
    """
    files = files.filter(col("entity").isin([entity.name for entity in ENTITIES]))
    schema = _expected_types(col("entity"))
    name = coalesce("column_name", lit(""))
    has_type_mismatch = (col("n_values") > 0) & ~_is_compatible_type(
        col("data_type"), try_element_at(schema, name)
    )
    inferred_types = infer_types(files)
    headers = inferred_types.groupBy("file_id").agg(
        collect_set(name).alias("names"),
        collect_set(when(has_type_mismatch, name)).alias("retyped"),
    )
    actual_columns = coalesce("names", array())
    expected_columns = map_keys(schema)
    added_columns = array_except(actual_columns, expected_columns)
    is_accepted = (
        isnotnull("names") & (size(added_columns) == 0) & (size("retyped") == 0)
    )
    return files.join(headers, "file_id", "left").select(
        "file_id",
        "entity",
        _listed(added_columns).alias("added"),
        _listed(array_except(expected_columns, actual_columns)).alias("missing"),
        _listed(col("retyped")).alias("retyped"),
        is_accepted.alias("accepted"),
    )


def _expected_types(entity_name: Column) -> Column:
    """Return a map from column name to expected type for the given entity."""
    schemas = []
    for entity in ENTITIES:
        names, types = zip(*entity.upload_types.items(), strict=True)
        schema = map_from_arrays(lit(list(names)), lit(list(types)))
        schemas.append(when(entity_name == entity.name, schema))
    return coalesce(*schemas)


def _is_compatible_type(actual_type: Column, expected_type: Column) -> Column:
    """Apply `csv_text.fits` to columns of type names, returning null if no type is expected."""
    type_pairs = product((*csv_text.CELL_TYPES, "string"), repeat=2)
    compatible_pairs = [" ".join(pair) for pair in type_pairs if csv_text.fits(*pair)]
    return concat(actual_type, lit(" "), expected_type).isin(compatible_pairs)


def _listed(names: Column) -> Column:
    return concat_ws(",", sort_array(names))
