"""Read and write web archives (WARC, ISO 28500) as DataFrames with one row per record.

A record has ``headers``, with order and duplicates preserved, and a binary ``block``. Files are
streamed, so a task holds one batch of records in memory rather than a whole file.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    transform,
)

from tillworks.llm import files
from tillworks.llm.tasks import (
    SLICE_BYTES,
    SLICE_ROWS,
    Batches,
    map_batches,
    split_batches,
    repartition_for_compute,
)
from tillworks.sources.folders import exists

SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
GZIP_MAGIC = b"\x1f\x8b"
MAX_LINE_BYTES = 2**24

Headers = list[tuple[str, str]]


class Record(NamedTuple):
    headers: Headers
    block: bytes

    def compressed(self, level: int = 3) -> bytes:
        """Serialize the record as a standalone gzip member, recomputing ``Content-Length``."""
        fields = [
            field for field in self.headers if field[0].lower() != "content-length"
        ]
        lines = [
            "WARC/1.1",
            *map(": ".join, fields),
            f"Content-Length: {len(self.block)}",
            "",
            "",
        ]
        if not "".join(lines).isprintable():
            lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
        header_text = "\r\n".join(lines)
        return zlib.compress(
            header_text.encode() + self.block + b"\r\n\r\n", level, wbits=31
        )


def header(name: str) -> Column:
    """Return a header's first value, matching its name case-insensitively, or null if absent."""
    names = transform("headers.name", lambda x: lower(x))
    return get("headers.value", array_position(names, name.lower()) - 1)


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file ``path`` in the folder's manifest, falling back to a scan for WARC files."""
    if exists(spark, f"{folder}/{files.MANIFEST}"):
        path = concat_ws("/", lit(files.qualify_path(spark, folder)), "file")
        paths = files.read_manifest(spark, folder).select(path.alias("path"))
    else:
        pattern = "*.{warc,wat,wet}{,.gz}"
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
        paths = reader.load(folder, format="binaryFile").select("path")
    return repartition_for_compute(paths, "path")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from a folder's uncompressed or gzipped files, failing on any corrupt file."""

    def read_partition(batches: Batches) -> Iterator[list]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from _records_to_batches(iter_records(path))

    return map_batches(list_files(spark, folder), read_partition, SCHEMA)


def write_records(records: DataFrame, folder: str) -> None:
    """Write each partition as a ``.warc.gz`` file.

    Null blocks are written as empty, and headers with a null name or value are dropped.
    """
    folder = files.create_output_dir(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[list]:
        rows = chain.from_iterable(
            map(_batch_to_records, split_batches(batches, "block"))
        )
        if (first := next(rows, None)) is not None:
            filename = f"{files.task_attempt_filename()}.warc.gz"
            with files.open_to_write(f"{folder}/{filename}") as file:
                file.writelines(record.compressed() for record in chain([first], rows))
            yield [[filename]]

    valid_headers = F.filter(
        "headers", lambda x: concat(x["name"], x["value"]).isNotNull()
    )
    normalized = records.select(
        coalesce(valid_headers, F.array()).alias("headers"),
        coalesce("block", lit(b"")).alias("block"),
    )
    files.write_manifest(
        map_batches(normalized, write_partition, "file string"), folder
    )


def iter_records(path: str) -> Iterator[Record]:
    """Stream the records of a single file."""
    with files.open_to_read(path) as file:
        is_gzipped = file.read_at(2, 0) == GZIP_MAGIC
        file.seek(0)
        stream = pa.CompressedInputStream(file, "gzip") if is_gzipped else file
        try:
            yield from _parse_records(io.BufferedReader(stream, 2**20))
        except (ValueError, OSError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def parse_fields(lines: Iterable[str]) -> Headers:
    """Parse ``name: value`` lines, appending indented continuation lines to the previous value."""
    fields = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    def read_line() -> str:
        return stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")

    while version := stream.readline(MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers = parse_fields(iter(read_line, ""))
        length = int(headers_to_dict(headers).get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("a record is cut short")
        yield Record(headers, block)


def _records_to_batches(records: Iterable[Record]) -> Iterator[list]:
    headers, blocks, n_bytes = [], [], 0
    for record in records:
        headers.append(record.headers)
        blocks.append(record.block)
        n_bytes += len(record.block)
        if n_bytes >= SLICE_BYTES or len(blocks) >= SLICE_ROWS:
            yield [headers, blocks]
            headers, blocks, n_bytes = [], [], 0
    yield [headers, blocks]


def _batch_to_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names, values = (
        array.to_numpy(False) for array in batch["headers"].flatten().flatten()
    )
    fields = zip(names, values, strict=True)
    counts = batch["headers"].value_lengths().to_numpy()
    blocks = batch["block"].to_numpy(False)
    return (
        Record(list(islice(fields, n)), block)
        for n, block in zip(counts, blocks, strict=True)
    )
