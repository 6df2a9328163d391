"""Monetary sums that are deterministic regardless of partitioning.

Amounts are doubles, and floating-point addition is order-dependent. Integer values add exactly up
to 2**53, so amounts are summed in cents. Unlike a decimal accumulator, this preserves fractional
cents, ``Infinity`` and ``NaN``, and stays on Spark's primitive aggregation path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to cents, giving an exact integer value if it has no fractional cents."""
    amount = col(amount) if isinstance(amount, str) else amount
    scaled = amount * 100
    rounded = rint(scaled)
    return when(rounded / 100 == amount, rounded).otherwise(scaled)


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning null if there are none."""
    return F.sum(to_cents(amount)) / 100


def rounded_money_sum(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts and round to cents, returning 0 if there are none."""
    return round_to_cents(coalesce(money_sum(amount), lit(0.0)))


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)
