"""Logistic regression with column expressions as inputs and output."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, log1p, rint, when

from tillworks.sources.scratch import ScratchFolder

# Just enough regularization to keep weights finite when a feature separates the classes perfectly.
L2_PENALTY = 1e-4


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on a boolean label and return its probability expression.

    Rows with a null label are dropped, and null or non-finite features are treated as 0. Duplicate
    examples are aggregated into one weighted row, so with low-cardinality features the cost per
    solver iteration is independent of input size. Scoring is plain arithmetic within the scan.
    """
    features = [finite_or_zero(feature) for feature in features]
    names = [f"x{index}" for index in range(len(features))]
    weighted_df = (
        train_df.filter(label.isNotNull())
        .groupBy(
            *map(Column.alias, features, names), label.cast("double").alias("label")
        )
        .agg(count("*").alias("weight"))
    )
    with ScratchFolder(train_df.sparkSession) as scratch:
        weighted_df, metrics = scratch.keep_measured(
            weighted_df,
            total=F.sum("weight"),
            positive=F.sum(col("weight") * col("label")),
        )
        n_total = metrics["total"] or 0
        n_positive = metrics["positive"] or 0
        if n_positive in (0, n_total):
            return lit((n_positive + 1) / (n_total + 2))
        estimator = LogisticRegression(weightCol="weight", regParam=L2_PENALTY)
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector(array(*names)))
        )
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    value = value.cast("double")
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)


def quantized_log1p(value: Column, steps: int = 20) -> Column:
    """Round ``ln(1 + value)`` to the nearest ``1 / steps`` so similar examples can be grouped."""
    return rint(log1p(value) * steps) / steps
