"""File system utilities for any Hadoop-compatible storage available to the session.

PySpark has no API for these operations, so this module goes through the session's JVM. Each name
or size costs one JVM call, and a table can have a million files, so listings are iterated lazily.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    return sorted(_visible_names(_list_statuses(spark, path)))


def iter_children_reversed(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over `children` in reverse order, fetching each name lazily."""
    statuses = _list_statuses(spark, path)
    statuses.sort()
    return _visible_names(reversed(statuses))


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has no `children`."""
    return not any(_visible_names(_list_statuses(spark, path)))


def file_lengths(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Return the ``length`` of each file under the paths without opening the files.

    As with any Spark scan, zero-byte files are skipped.
    """
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.select("length")


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files, including empty ones."""
    return len(df._jdf.inputFiles())


def input_size_exceeds(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the total size of a DataFrame's input files exceeds ``max_bytes``."""
    sizes = (_file_size(df.sparkSession, uri) for uri in df._jdf.inputFiles())
    return any(total > max_bytes for total in accumulate(sizes, initial=0))


def _list_statuses(spark: SparkSession, path: str) -> list:
    """Return a directory's file statuses as a Java list, so that sorting runs in the JVM."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return []
    remote_iterators = spark._jvm.org.apache.hadoop.util.functional.RemoteIterators
    return remote_iterators.toList(fs.listStatusIterator(jvm_path))


def _visible_names(statuses: Iterable) -> Iterator[str]:
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def _file_size(spark: SparkSession, uri: str) -> int:
    fs, jvm_path = hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(jvm_path).getLen()
