"""Intermediate results materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillworks.sources.folders import hadoop_path


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A uniquely named temporary directory under `shared_folder`.

    It is deleted at the end of its ``with`` block or, without one, when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{shared_folder(spark)}/tillworks-{uuid.uuid4().hex}"
        self._file_system, self._location = hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back, truncating its lineage.

        Unlike a checkpoint, the result is columnar and has accurate size statistics.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a DataFrame like `keep`, collecting aggregate metrics during the write."""
        observation = Observation()
        aggregates = (metric.alias(name) for name, metric in metrics.items())
        return self.keep(df.observe(observation, *aggregates)), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store the result for the lifetime of the application."""
    return ScratchFolder(df.sparkSession).keep(df)


def folder_or_scratch(spark: SparkSession, folder: str | None) -> str:
    """Return the given output directory, falling back to a scratch directory for a trial run."""
    return folder or ScratchFolder(spark).path
