"""Daily data quality gate that flags days with zero or negative checkout revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    median,
    sequence,
    when,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.money import rounded_money_sum

MERGE = "merge"
ALARM = "alarm"


def gate_status(total: Column) -> Column:
    """Return `ALARM` if ``total`` is zero or negative, otherwise `MERGE`."""
    return when(total <= 0, ALARM).otherwise(MERGE)


def checkout_totals(checkouts: DataFrame) -> DataFrame:
    """Return checkout count and value, rounded to cents, per ``ds``. Supports streaming input."""
    return checkouts.groupBy("ds").agg(
        count("*").alias("n_checkouts"),
        rounded_money_sum("total_value").alias("checkout_total"),
    )


def revenue_gate(dates: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the checkout totals and `gate_status` for each day in ``dates``.

    Uses a left join because a day without checkouts has no totals row but must still be flagged.
    """
    total = coalesce_zero("checkout_total")
    return dates.join(totals, "ds", "left").select(
        "ds",
        coalesce_zero("n_checkouts").alias("n_checkouts"),
        total.alias("checkout_total"),
        gate_status(total).alias("status"),
    )


def detect_anomalies(
    gate_results: DataFrame, lookback_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compare each day's total with the median of passing days in the prior ``lookback_days``.

    ``verdict`` is ``alarm`` if the day failed the gate, ``unknown`` if there is no baseline,
    ``low`` or ``high`` if the total deviates by more than a factor of ``factor``, and ``normal``
    otherwise. The median prevents a single outlier from masking or triggering the next alert.
    """
    offset = col("ago")
    total = col("checkout_total")
    baseline = col("baseline")
    passed = col("status") == MERGE
    with_baseline = (
        gate_results.withColumn("ago", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("ds", offset).alias("ds"))
        .agg(
            F.max(when(offset == 0, total)).alias("checkout_total"),
            F.max(when(offset == 0, passed)).alias("passed"),
            median(when((offset > 0) & passed, total)).alias("baseline"),
        )
        .filter(isnotnull("passed"))
    )
    anomaly_status = (
        when(~col("passed"), ALARM)
        .when(baseline.isNull(), "unknown")
        .when(total < baseline / factor, "low")
        .when(total > baseline * factor, "high")
        .otherwise("normal")
    )
    return with_baseline.select("ds", total, baseline, anomaly_status.alias("verdict"))
