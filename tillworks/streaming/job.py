"""Base class and helpers for streaming jobs: checkpointing, on-disk state and output tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.functions.times import to_instant
from tillworks.sources.tables import KeyedTable, Table

# State can be unbounded, so keep it on disk and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``<root>/<class name>/``.

    A job restarted with the same root resumes from its checkpoint, and Spark replays the
    unfinished batch. The file sink skips batches that are already committed, as does a `Table`
    that is given the batch id.

    Attributes:
        HISTORY: number of superseded snapshots per table that a running job retains for readers.
    """

    HISTORY = 10

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/{type(self).__name__}"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming plan with its output mode and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def own_table(self, name: str) -> Table:
        """Return a table in the job's directory for each batch to overwrite."""
        return Table(self.spark, f"{self.folder}/{name}", history=self.HISTORY)

    def own_keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table in the job's directory for each batch to upsert into."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, history=self.HISTORY
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _temporary_defaults(self.spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the `result`."""
        self.start(*streams).awaitTermination()
        return self.result()


def with_event_time(
    df: DataFrame, time_col: str, out_col: str, lateness: str | None
) -> DataFrame:
    """Add ``time_col`` as the event-time instant ``out_col``, with an optional watermark.

    With a ``lateness`` such as ``"4 days"``, Spark evicts state that far behind the latest event
    and drops records older than the watermark. Without one, state is retained indefinitely.
    """
    df = df.withColumn(out_col, to_instant(col(time_col)))
    return df.withWatermark(out_col, lateness) if lateness else df


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the ``with`` block, then unpersist it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
