"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    log1p,
    rint,
    stddev_pop,
)

from tillworks.models.logistic import finite_or_zero
from tillworks.sources.scratch import ScratchFolder

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# Precision of the fitted cluster centres, in standard deviations.
GRID_CELL_SIZE = 0.01


def segment_customers(rfm: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add a ``segment`` column from 0 to ``k - 1``, in ascending order of typical spend.

    Features are log-transformed and standardised first. Otherwise spend would dominate the other
    two, and an outlier such as a reseller would form its own cluster.
    """
    log_features = {name: finite_or_zero(log1p(name)) for name in RFM_COLUMNS}
    customers, metrics = ScratchFolder(rfm.sparkSession).keep_measured(
        rfm,
        n_customers=count("*"),
        **{f"mean_{name}": avg(value) for name, value in log_features.items()},
        **{f"spread_{name}": stddev_pop(value) for name, value in log_features.items()},
    )
    if metrics["n_customers"] == 0:
        return customers.withColumn("segment", lit(0))
    features = [
        (value - metrics[f"mean_{name}"]) / (metrics[f"spread_{name}"] or 1.0)
        for name, value in log_features.items()
    ]
    centres = sorted(
        _fit_centres(customers, features, k, seed), key=lambda centre: centre[-1]
    )
    distances = array(*(_squared_distance(features, centre) for centre in centres))
    nearest_index = array_position("_distances", array_min("_distances")) - 1
    return (
        customers.withColumn("_distances", distances)
        .withColumn("segment", nearest_index.cast("int"))
        .drop("_distances")
    )


def _fit_centres(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means on features quantised to a fine grid, weighting each cell by its row count.

    The number of occupied cells plateaus as the data grows, and so does the cost per iteration.
    """
    quantised = (rint(value / GRID_CELL_SIZE) * GRID_CELL_SIZE for value in features)
    cell_counts = df.groupBy(*map(Column.alias, quantised, RFM_COLUMNS)).count()
    with ScratchFolder(df.sparkSession) as scratch:
        points = scratch.keep(cell_counts).withColumn(
            "features", array_to_vector(array(*RFM_COLUMNS))
        )
        model = KMeans(
            k=k, seed=seed, weightCol="count", maxIter=100, tol=GRID_CELL_SIZE
        ).fit(points)
    return [centre.tolist() for centre in model.clusterCenters()]


def _squared_distance(features: list[Column], centre: list[float]) -> Column:
    return sum(
        (value - centre_value) ** 2
        for value, centre_value in zip(features, centre, strict=True)
    )
