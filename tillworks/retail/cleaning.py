"""Per-entity cleaning, based on the rules in `tillworks.entities`."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tillworks.entities import INGESTED_AT, Entity
from tillworks.functions.columns import all_not_null
from tillworks.functions.conversions import fail_if_unparseable
from tillworks.operators.ranking import dedup_by_key, ascending_nulls_last


def conform(raw: DataFrame, entity: Entity, *, strict: bool = False) -> DataFrame:
    """Drop rows with a null ID and convert the entity's columns. Other columns pass through.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """
    return raw.filter(all_not_null(*entity.ids)).withColumns(
        _conversions(entity, strict)
    )


@cache
def _conversions(entity: Entity, strict: bool) -> dict[str, Column]:
    """Build the entity's conversion expressions. Cached because this takes hundreds of JVM calls."""
    exprs = {}
    for name, column_type in entity.cells.items():
        converted = column_type.convert(col(name))
        exprs[name] = (
            fail_if_unparseable(col(name), converted, f"{entity.name}.{name}")
            if strict
            else converted
        )
    return exprs


def tie_break_columns(df: DataFrame, entity: Entity) -> list[str]:
    """Return the tie-break columns for deduplication: entity columns first, then any extras."""
    extra_columns = [
        name for name in df.columns if name not in (*entity.columns, INGESTED_AT)
    ]
    return entity.columns[1:] + extra_columns


def clean(raw: DataFrame, entity: Entity, *, strict: bool = False) -> DataFrame:
    """Convert, deduplicate and validate an entity, returning at most one row per key.

    Deduplication keeps the first row in ascending order and runs before validation. If that row is
    invalid, the key is dropped even when another duplicate is valid.
    """
    conformed = conform(raw, entity, strict=strict)
    deduplicated = dedup_by_key(
        conformed,
        [entity.key],
        ascending_nulls_last(tie_break_columns(conformed, entity)),
    )
    return deduplicated.filter(entity.is_valid())


def with_audit_timestamp(
    df: DataFrame, column_name: str, run_at: datetime | None = None
) -> DataFrame:
    """Add a column with the run timestamp, defaulting to the current time."""
    return df.withColumn(column_name, lit(run_at) if run_at else current_timestamp())
