"""Data quality checks of landed records against the feed service's contract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    log,
    struct,
    unix_date,
    when,
)

from tillworks.feeds import Feed
from tillworks.functions.columns import all_not_null, any_of
from tillworks.operators.frames import with_labels


def violation_conditions(feed: Feed) -> dict[str, Column]:
    """Return a condition for each violation type. A null field counts only as incomplete."""
    return {
        "incomplete": ~all_not_null(*feed.fields),
        "late": col(feed.time).cast("date") < col("ds"),
        "out_of_range": any_of(
            ~col(name).between(*bounds) for name, bounds in feed.ranges.items()
        ),
        "unknown_label": any_of(
            ~col(name).isin(*allowed) for name, allowed in feed.labels.items()
        ),
    }


def quality_report(records: DataFrame, feed: Feed) -> DataFrame:
    """Count records, duplicates and matches for each of the `violation_conditions` per ``ds``."""
    row_count = col("count")
    violation_counts = (
        F.sum(when(condition, row_count).otherwise(0)).alias(f"n_{name}")
        for name, condition in violation_conditions(feed).items()
    )
    record_counts = records.groupBy("ds", *feed.fields).count()
    report = record_counts.groupBy("ds").agg(
        F.sum(row_count).alias("n_records"),
        F.sum(row_count - 1).alias("n_repeats"),
        *violation_counts,
    )
    return with_labels(report, feed=feed.name)


def label_drift(records: DataFrame, feed: Feed, lookback_days: int = 7) -> DataFrame:
    """Measure the drift of each label field's daily distribution from the preceding days.

    ``drift`` is the population stability index (PSI); 0.25 or more is commonly considered a
    significant shift. It is null if the lookback window has no records. Unknown and null labels
    share one extra bucket.
    """
    # Additive smoothing of 0.5 per label keeps the PSI finite when a label is absent.
    label_counts = (
        struct(lit(field), lit(label_index), count_if(has_label) + 0.5)
        for field, allowed in feed.labels.items()
        for label_index, has_label in enumerate(_label_conditions(col(field), allowed))
    )
    daily_counts = records.groupBy("ds").agg(array(*label_counts).alias("counts"))
    label_window = Window.partitionBy("field", "label").orderBy(unix_date("ds"))
    baseline_count = F.sum("n").over(label_window.rangeBetween(-lookback_days, -1))
    day_window = Window.partitionBy("field", "ds")
    actual, expected = col("n"), col("earlier")
    drift = (
        daily_counts.select("ds", inline("counts").alias("field", "label", "n"))
        .withColumn("earlier", baseline_count)
        .withColumns(
            {
                name: col(name) / F.sum(name).over(day_window)
                for name in ("n", "earlier")
            }
        )
        .groupBy("field", "ds")
        .agg(F.sum((actual - expected) * log(actual / expected)).alias("drift"))
    )
    return with_labels(drift, feed=feed.name)


def _label_conditions(label: Column, allowed: Sequence[str]) -> list[Column]:
    return [
        *(label == value for value in allowed),
        label.isNull() | ~label.isin(*allowed),
    ]
