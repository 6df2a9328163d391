"""Strict validation and parsing for JSON string columns.

``from_json`` is lenient: it accepts single quotes, ignores content after the first value and treats
a single object as a one-element array. Truncated or concatenated responses must be rejected, so
structural validation is separate from parsing and reads every token of the input.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_KEYS = [f"k{secrets.token_hex(8)}" for _ in range(2)]


def parse(text: Column, schema: DataType | str) -> Column:
    """Parse standard JSON. A field of the wrong type becomes null without affecting the others."""
    return from_json(text, schema, STRICT_JSON_OPTIONS)


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object."""
    return _parse_single_value(text, "struct<>").isNotNull()


def is_array_of_objects(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON array containing only objects."""
    elements = _parse_single_value(text, "array<struct<>>")
    return coalesce(forall(elements, isnotnull), lit(False))


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON document with a space.

    Parsed with a ``string`` schema, the array ``[1]`` and the string ``"[1]"`` look the same. In
    the marked document, only an actual array starts with ``[`` and only an actual object with ``{``.
    """
    return replace(text, lit('"'), lit('" '))


def to_single_line(text: Column) -> Column:
    """Remove line breaks from well-formed JSON, where they can only occur between tokens."""
    return regexp_replace(text, r"[\r\n]\s*", "")


def _parse_single_value(text: Column, schema: str) -> Column:
    """Parse exactly one value matching the schema. Return null on a mismatch or trailing content.

    The text is wrapped in a larger document whose end sentinel is reached only if parsing succeeds.
    The wrapper's keys are random so that the input cannot spoof them.
    """
    value_key, end_key = _SENTINEL_KEYS
    wrapped = concat(lit(f'{{"{value_key}":['), text, lit(f'],"{end_key}":true}}'))
    parsed = parse(wrapped, f"{value_key} array<{schema}>, {end_key} boolean")
    # Bind the result in a lambda so the text is parsed once rather than once per field access.
    return transform(
        array(parsed),
        lambda doc: when(
            doc[end_key] & (size(doc[value_key]) == 1), get(doc[value_key], 0)
        ),
    )[0]
