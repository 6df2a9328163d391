"""Stream files between tasks and shared storage, for formats that Spark cannot write.

Each task attempt writes to a unique filename and returns that name as a row. Spark keeps the rows
of exactly one attempt per task, and these are stored as the directory's manifest. Readers rely on
the manifest, so they never see orphan files from failed or speculative attempts.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import exists, hadoop_path
from tillworks.sources.scratch import ScratchFolder

MANIFEST = "manifest"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the file system scheme to a path so that it resolves the same way on every machine."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


def create_output_dir(spark: SparkSession, directory: str) -> str:
    """Create an output directory and return its qualified path. Fails if it has a manifest."""
    if exists(spark, f"{directory}/{MANIFEST}"):
        raise FileExistsError(f"{directory} has been written already")
    file_system, location = hadoop_path(spark, directory)
    file_system.mkdirs(location)
    return qualify_path(spark, directory)


def write_manifest(df: DataFrame, directory: str) -> None:
    """Commit a directory. Rows are materialized first, so a failed job leaves no manifest."""
    with ScratchFolder(df.sparkSession) as scratch:
        scratch.keep(df).write.parquet(f"{directory}/{MANIFEST}")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{MANIFEST}")


def task_attempt_filename() -> str:
    """Return a filename unique to the current task attempt. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}"


def open_to_write(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    return file_system.open_output_stream(location, compression=None, buffer_size=2**20)


def open_to_read(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
