"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

# Appending copies an array, so `scan` works in chunks of this size and flattens them at the end.
RUN = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is reused or used in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def scan(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: ``initial``, then the result of ``step(state, item)`` per item."""

    def append_state(states: Column, item: Column) -> Column:
        return concat(
            states, F.array(let(element_at(states, -1), lambda acc: step(acc, item)))
        )

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        state = element_at(element_at(acc, -1), -1)
        return concat(
            acc,
            F.array(F.slice(aggregate(chunk, F.array(state), append_state), 2, RUN)),
        )

    def split_chunks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(RUN))
        return transform(starts, lambda start: F.slice(array, start, RUN))

    return flatten(
        aggregate(let(items, split_chunks), F.array(F.array(initial)), scan_chunk)
    )


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2**52
