"""Small helpers that combine several columns into one."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from a file header."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(*names: str) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(isnotnull(name) for name in names)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sort_key(names: Iterable[str]) -> Column:
    """Build a struct of the columns that sorts like ``ORDER BY a NULLS LAST, b NULLS LAST, ...``.

    Its ``min`` is the first row in that order, and each column is accessible as a struct field.
    """
    fields = []
    for name in names:
        fields += [isnull(named(name)).alias(f"_no_{name}"), named(name)]
    return struct(*fields)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
