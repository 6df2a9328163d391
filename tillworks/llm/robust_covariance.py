"""Per-group minimum covariance determinant (MCD) estimation, using only DataFrame operations.

The estimate is the mean and covariance of the fixed-size subset of a group whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): refit
on the points nearest to the current estimate, which never increases the determinant. A variance
floor keeps the matrix invertible when most points are identical (Boudt et al., 2020).

Each step scans the points once without sorting them. It aggregates their moments into narrow
distance buckets (shells), reducing a group of any size to a few hundred rows before the shuffle.
"""

import math
from bisect import bisect
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    rint,
    stddev_pop,
    struct,
)

from tillworks.llm.corpus import broadcast_if_small
from tillworks.sources.scratch import ScratchFolder

# Shells per doubling of the squared distance. Points in the same shell are treated as equidistant.
SHELLS_PER_OCTAVE = 16
# Iteration stops when no group's log-determinant decreases by more than this.
CONVERGENCE_TOLERANCE = 0.02
# Fraction of normally distributed points included in the final, reweighted fit.
REWEIGHTING_QUANTILE = 0.975


def fit(
    points: DataFrame,
    min_stddevs: Mapping[str, float],
    support_fraction: float = 0.75,
    min_points: int = 2,
) -> DataFrame:
    """Fit a ``center`` and flattened ``precision`` matrix per ``group`` of at least ``min_points``.

    Args:
        points: rows with a non-null ``group`` and finite feature values. Scanned once per step.
        min_stddevs: a standard deviation per feature column, whose square is added to the variance.
        support_fraction: the fraction of each group assumed to be free of outliers.
    """
    scratch = ScratchFolder(points.sparkSession)
    feature_cols = list(min_stddevs)
    metric_exprs = {
        "n_rows": count("*"),
        "gain": F.max(col("previous") - col("log_det")),
    }
    models, metrics = scratch.keep_measured(
        _initial_estimates(points, min_stddevs, min_points), **metric_exprs
    )

    model_window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(model_window.orderBy("shell")) - col("n")
    n_remaining = ceil(F.sum("n").over(model_window) * support_fraction) - n_closer
    shell_weight = greatest(lit(0.0), least(lit(1.0), n_remaining / col("n")))
    while metrics["n_rows"] and metrics["gain"] > CONVERGENCE_TOLERANCE:
        shells = _aggregate_shells(
            points,
            broadcast_if_small(models, metrics["n_rows"] * len(feature_cols)),
            feature_cols,
        )
        models, metrics = scratch.keep_measured(
            _refit(shells, shell_weight, support_fraction, min_stddevs), **metric_exprs
        )

    sortable_model = struct("log_det", "start", "center", "precision")
    best_models = (
        models.groupBy("group")
        .agg(F.min(sortable_model).alias("best"))
        .select("group", "best.*")
    )
    shells = _aggregate_shells(
        points,
        broadcast_if_small(best_models, metrics["n_rows"] * len(feature_cols)),
        feature_cols,
    )
    is_inlier = col("shell") <= _shell_index(
        lit(chi_square_quantile(REWEIGHTING_QUANTILE, len(feature_cols)))
    )
    reweighted = _refit(
        shells, is_inlier.cast("double"), REWEIGHTING_QUANTILE, min_stddevs
    )
    return reweighted.select("group", "center", "precision")


def squared_distance(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance, using each row's ``center`` and ``precision``."""
    deviations = [f"({name} - center[{i}])" for i, name in enumerate(feature_cols)]
    terms = (
        f"{1 + (i != j)} * precision[{i * len(feature_cols) + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(len(feature_cols)), 2)
    )
    return expr(f"abs({' + '.join(terms)})")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, accurate to 0.001."""
    return (
        bisect(
            range(1, 200_000), probability, key=lambda x: _chi_square_cdf(x / 1000, dof)
        )
        / 1000
    )


def _chi_square_cdf(value: float, dof: int) -> float:
    shapes = (dof / 2 + term for term in range(400))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in shapes
    )


def _initial_estimates(
    points: DataFrame, min_stddevs: Mapping[str, float], min_points: int
) -> DataFrame:
    """Return two initial estimates per group: median with IQR, and mean with standard deviation.

    Values are rounded to a tenth of the minimum standard deviation, which limits the cardinality
    that the exact percentile aggregation has to track.
    """
    aggregates = [count("*").alias("n")]
    for name, min_stddev in min_stddevs.items():
        rounded = rint(col(name) * (10 / min_stddev)) * (min_stddev / 10)
        q1, median, q3 = map(percentile(rounded, [0.25, 0.5, 0.75]).getItem, range(3))
        aggregates.append(array(median, avg(name)).alias(f"{name}_center"))
        aggregates.append(
            array((q3 - q1) / 1.349, stddev_pop(name)).alias(f"{name}_spread")
        )
    groups = points.groupBy("group").agg(*aggregates).filter(col("n") >= min_points)
    diagonal_precision = (
        (
            f"1 / (pow({row}_spread[start], 2) + {min_stddevs[row] ** 2}d)"
            if row == column
            else "0d"
        )
        for row, column in product(min_stddevs, repeat=2)
    )
    return groups.withColumn("start", explode(lit([0, 1]))).selectExpr(
        "group",
        "start",
        f"array({', '.join(f'{name}_center[start]' for name in min_stddevs)}) AS center",
        f"array({', '.join(diagonal_precision)}) AS precision",
        "1e300d AS log_det",
        "double('inf') AS previous",
    )


def _shell_index(squared_dist: Column) -> Column:
    return floor(log2(1 + squared_dist) * SHELLS_PER_OCTAVE)


def _aggregate_shells(
    points: DataFrame, models: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the point count, feature sums and sums of products per model and distance shell."""
    terms = [(name,) for name in feature_cols] + list(
        combinations_with_replacement(sorted(feature_cols), 2)
    )
    sums = (expr(f"sum({' * '.join(term)}) AS {'_by_'.join(term)}") for term in terms)
    shell = _shell_index(squared_distance(feature_cols)).alias("shell")
    by_shell = points.join(models, "group").groupBy("group", "start", "log_det", shell)
    return by_shell.agg(count("*").alias("n"), *sums)


def _refit(
    shells: DataFrame,
    weight: Column,
    support_fraction: float,
    min_stddevs: Mapping[str, float],
) -> DataFrame:
    """Refit the models on the weighted shells, scaling the covariance to correct for trimming."""
    n_features = len(min_stddevs)
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )

    def mean_sql(*term: str) -> str:
        return f"(sum(weight * {'_by_'.join(sorted(term))}) / sum(weight * n))"

    covariances = (
        f"{consistency_factor}d * ({mean_sql(row, column)} - {mean_sql(row)} * {mean_sql(column)})"
        f" + {min_stddevs[row] ** 2 * (row == column)}d"
        for row, column in product(min_stddevs, repeat=2)
    )
    fitted = (
        shells.withColumn("weight", weight)
        .groupBy("group", "start", col("log_det").alias("previous"))
        .agg(
            expr(f"array({', '.join(map(mean_sql, min_stddevs))}) AS center"),
            expr(f"array({', '.join(covariances)}) AS covariance"),
        )
    )
    inverted = fitted.withColumn("inverse", _invert("covariance", n_features))
    return inverted.select("group", "start", "center", "inverse.*", "previous")


def _invert(matrix_col: str, size: int) -> Column:
    """Compute ``precision`` and ``log_det`` of a flattened covariance with the sweep operator."""
    row = f"int(at div {size})"
    column = f"(at % {size})"
    pivot = f"swept.cells[k * {size + 1}]"
    return expr(f"""
        aggregate(
            sequence(0, {size - 1}),
            struct({matrix_col} AS cells, 0d AS log_det),
            (swept, k) -> struct(
                transform(swept.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / cell
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - swept.cells[{row} * {size} + k]
                              * swept.cells[k * {size} + {column}] / {pivot}
                END) AS cells,
                swept.log_det + ln({pivot}) AS log_det),
            swept -> struct(transform(swept.cells, cell -> -cell) AS precision,
                            swept.log_det AS log_det))
    """)
