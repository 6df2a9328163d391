"""Versioned tables with atomic writes, so an interrupted job never exposes partial data.

Spark's overwrite mode deletes a directory before writing to it. Here each write goes to a new
version directory instead, and is committed only once Spark has written its ``_SUCCESS`` marker::

    silver/orders/00000007-full/            full snapshot
    silver/orders/00000008-changes/         rows upserted since the previous version
    silver/orders/00000009-changes-batch4/  the same, written by micro-batch 4 of a stream

A table supports one writer at a time. By default nothing is deleted, so a DataFrame returned by
`Table.read` remains a consistent snapshot. A long-running writer can delete its own old versions.
It never deletes those of other runs, which `Table.superseded` lists for a retention job.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit
from pyspark.sql.types import StructType

from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.sources import folders

_VERSION_NAME = re.compile(r"(\d{8})-(full|changes)(?:-batch(\d+))?")
_DELETED = "_deleted"


class _Version(NamedTuple):
    path: str
    number: int
    is_full: bool
    batch_id: int | None


@dataclass(frozen=True)
class PlainTable:
    """An unversioned table stored directly at its path, for data lakes shared with other tools.

    Overwrites are atomic only if the format supports it, which Parquet does not.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        return not folders.is_empty(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, self.file_format)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema with ``df``, which must not read from this table."""
        df.write.save(self.path, self.file_format, "overwrite", overwriteSchema=True)
        return self.read()


class Table:
    """A versioned table in which each write is a full snapshot.

    Writes accept an optional micro-batch id. A batch that is already committed is not rewritten,
    which makes replay after a stream restart idempotent.
    A partitioned table needs an explicit ``schema``, because it has no files while it is empty.
    If ``history`` is set, each write calls `drop_superseded`, retaining that many old snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        *,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        history: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = schema
        self.partition_by = list(partition_by)
        self.history = history
        self._last_written: dict[str, StructType] = {}
        self._own: list[_Version] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return next(self._committed(), None) is not None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._scan(self._current()[0].path)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the data and schema, and return the stored rows."""
        return self._write(df, "full", batch_id)

    def last_batch(self) -> tuple[int | None, DataFrame]:
        """Return the batch id of the latest commit and the rows that it wrote."""
        latest = self._current()[-1]
        return latest.batch_id, self._scan(latest.path)

    def superseded(self) -> list[str]:
        """List the version paths older than the latest snapshot, which new readers do not use."""
        snapshot_number = self._current()[0].number
        return sorted(v.path for v in self._listed() if v.number < snapshot_number)

    def drop_superseded(self, keep: int = 0) -> None:
        """Delete the `superseded` versions written by this instance.

        The latest ``keep`` superseded snapshots and their changes are retained for active readers.
        """
        if keep < 0:
            raise ValueError(f"Cannot keep {keep} versions")
        retained = [version.number for version in self._own if version.is_full][
            -1 - keep :
        ]
        while len(retained) > keep and self._own[0].number < retained[0]:
            fs, jvm_path = folders.hadoop_path(self.spark, self._own.pop(0).path)
            fs.delete(jvm_path, True)

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> DataFrame:
        if committed := self._written_by(batch_id):
            # Force evaluation: a stream commits a batch's state only when its rows are computed.
            df.write.format("noop").mode("append").save()
            return self._scan(committed.path)
        version_number = next((version.number for version in self._listed()), 0) + 1
        batch_suffix = "" if batch_id is None else f"-batch{batch_id}"
        path = f"{self.path}/{version_number:08d}-{kind}{batch_suffix}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(path, self.file_format, partitionBy=self.partition_by or None)
        self._last_written = {path: df.schema}
        self._own.append(_Version(path, version_number, kind == "full", batch_id))
        if self.history is not None:
            self.drop_superseded(self.history)
        return self._scan(path)

    def _written_by(self, batch_id: int | None) -> _Version | None:
        """Return the version committed by an earlier attempt at this micro-batch, if any."""
        latest = None if batch_id is None else next(self._committed(), None)
        if latest is None or latest.batch_id is None or latest.batch_id < batch_id:
            return None
        if latest.batch_id > batch_id:
            raise RuntimeError(
                f"{self.path} holds batch {latest.batch_id} but was offered batch {batch_id}: "
                "the stream's saved progress does not belong to this table"
            )
        return latest

    def _scan(self, path: str) -> DataFrame:
        schema = self._last_written.get(path, self.schema)
        return self.spark.read.load(path, self.file_format, schema)

    def _listed(self) -> Iterator[_Version]:
        """Iterate over all versions, including uncommitted ones, newest first."""
        matches = map(
            _VERSION_NAME.fullmatch,
            folders.iter_children_reversed(self.spark, self.path),
        )
        return (
            _Version(
                path=f"{self.path}/{match[0]}",
                number=int(match[1]),
                is_full=match[2] == "full",
                batch_id=int(match[3]) if match[3] else None,
            )
            for match in matches
            if match
        )

    def _committed(self) -> Iterator[_Version]:
        """Yield the committed versions, newest first."""
        for version in self._listed():
            if folders.exists(self.spark, f"{version.path}/_SUCCESS"):
                yield version

    def _current(self) -> list[_Version]:
        """Return the latest snapshot and the change versions after it, oldest first."""
        versions = []
        for version in self._committed():
            versions.append(version)
            if version.is_full:
                return versions[::-1]
        raise FileNotFoundError(f"No table has been written to {self.path}")


class KeyedTable(Table):
    """A merge-on-read table that supports upserts at a cost proportional to the update size.

    An upsert writes only its own rows, and `read` merges them with earlier versions. After
    ``max_changes`` upserts the table is compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 16,
        **layout,
    ):
        super().__init__(spark, path, **layout)
        self.keys = list(keys)
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        """Return each key's rows from the latest version that contains the key."""
        snapshot, *change_versions = self._current()
        base_df = self._scan(snapshot.path)
        if not change_versions:
            return base_df
        reader = self.spark.read.schema(base_df.withColumn(_DELETED, lit(True)).schema)
        changes_df = union_all(
            reader.parquet(version.path).withColumn("_version", lit(version.number))
            for version in change_versions
        )
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(desc("_version")))
        latest_df = changes_df.withColumn("_age", rank).filter(
            (col("_age") == 1) & isnull(_DELETED)
        )
        unchanged_df = lookup(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_version", "_age", _DELETED))

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        clear: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows that have matching keys.

        Existing rows for the keys in ``clear`` are deleted even if ``df`` has no rows for them.
        Returns the rows that were written.
        """
        if not self.exists():
            return self.replace(df, batch_id)
        if len(self._current()) > self.max_changes and not self._written_by(batch_id):
            self.replace(self.read())
        if clear is not None:
            tombstones_df = clear.select(*self.keys, lit(True).alias(_DELETED))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(df, "changes", batch_id)
