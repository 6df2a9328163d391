"""Compressed storage for a tokenized corpus, with random access to individual tokens.

Each task writes one ``.dac`` file of segments. A segment holds whole documents, little-endian::

    "TDAC", u32 n_documents, then per document i64 doc_id, u8 id_is_null, u32 n_tokens,
    then the token ids of all documents, encoded with `direct_codes`

The manifest has one row per segment: ``file``, ``byte_offset``, ``first_doc_id``, ``last_doc_id``,
``n_documents``, ``n_tokens`` and ``first_token``, the number of tokens in all preceding segments.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence

from tillworks.llm import direct_codes, files
from tillworks.llm.corpus import select_texts
from tillworks.llm.encoding import Encoder, encoder_for, broadcast_tokenizer
from tillworks.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    split_batches,
    repartition_for_compute,
)
from tillworks.operators.joins import lookup
from tillworks.operators.running import BLOCK, with_preceding_aggregates
from tillworks.sources.scratch import ScratchFolder

MAGIC = b"TDAC"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
# A segment is flushed once it reaches this many tokens. Each task buffers one segment in memory.
SEGMENT_TOKENS = 2**21


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``eos_id`` and write the token ids in ``doc_id`` order.

    Null or empty text is stored as just ``eos_id``, and long texts are never split. Null document
    ids sort first. Rows with duplicate ids are all kept, ordered by text. Other columns are
    ignored, and empty input produces an empty manifest. Fails if ``folder`` already has a manifest.
    """
    spark = docs.sparkSession
    folder, tokenizer_bc = files.create_output_dir(spark, folder), broadcast_tokenizer(
        spark, tokenizer_path
    )

    def write_partition(batches: Batches) -> Iterator[list]:
        segments = _encode_segments(
            batches, encoder_for(tokenizer_bc.value), eos_id, segment_tokens
        )
        if (first := next(segments, None)) is None:
            return
        filename = f"{files.task_attempt_filename()}.dac"
        with files.open_to_write(f"{folder}/{filename}") as file:
            for entries, ids in chain([first], segments):
                doc_id_range = _doc_ids(entries[[0, -1]]).to_pylist()
                yield [
                    [v]
                    for v in (
                        filename,
                        file.tell(),
                        *doc_id_range,
                        len(entries),
                        len(ids),
                    )
                ]
                file.write(
                    MAGIC + len(entries).to_bytes(4, "little") + entries.tobytes()
                )
                file.write(direct_codes.encode(ids))

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segment_metadata = map_batches(
        sorted_docs,
        write_partition,
        "file string, byte_offset bigint, first_doc_id bigint, last_doc_id bigint, "
        "n_documents bigint, n_tokens bigint",
    )
    with ScratchFolder(spark) as scratch:
        segments = scratch.keep(segment_metadata).withColumn(BLOCK, col("file"))
        sums = {"first_token": col("n_tokens")}
        files.write_manifest(
            with_preceding_aggregates(segments, [], ["byte_offset"], sums=sums), folder
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    The token ids are packed into one binary value as little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[list]:
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_to_read(f"{folder}/{segment['file']}") as file:
                entries, reader = _open_segment(file, segment["byte_offset"])
                offsets = lengths_to_offsets(entries["n_tokens"])
                ids = to_binary_array(reader.ids(0, int(offsets[-1])), offsets)
            yield [
                _doc_ids(entries),
                segment["first_token"] + offsets[:-1],
                np.diff(offsets),
                ids,
            ]

    segments = repartition_for_compute(
        files.read_manifest(spark, folder), "first_token"
    )
    return map_batches(
        segments,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each corpus ``position``, dropping out-of-range positions."""
    spark = positions.sparkSession
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            ids = []
            for (filename, offset), rows in groupby(
                batch.to_pylist(), itemgetter("file", "byte_offset")
            ):
                with files.open_to_read(f"{folder}/{filename}") as file:
                    _, reader = _open_segment(file, offset)
                    ids += [
                        reader.ids(row["place"], row["place"] + 1).item()
                        for row in rows
                    ]
            yield [batch["position"], ids]

    position = col("position")
    first = col("first_token")
    last = first + col("n_tokens") - 1
    buckets = sequence(floor(first / SEGMENT_TOKENS), floor(last / SEGMENT_TOKENS))
    segments = files.read_manifest(spark, folder).withColumn(
        "stretch", explode(buckets)
    )
    requested = positions.select(
        position, floor(position / SEGMENT_TOKENS).alias("stretch")
    )
    matched = lookup(
        requested, segments, ["stretch"], where=position.between(first, last)
    )
    lookups = matched.select(
        position, "file", "byte_offset", (position - first).alias("place")
    )
    sorted_lookups = lookups.sortWithinPartitions(position)
    return map_batches(
        sorted_lookups, read_partition, "position bigint, token_id bigint"
    )


def _encode_segments(
    batches: Batches, encoder: Encoder, eos_id: int, segment_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document entries and token ids of each segment."""
    entries, ids = [], []
    for batch in split_batches(batches, "text"):
        batch_ids, offsets = encoder.encode(batch["text"], eos_id)
        fields = [
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            np.diff(offsets),
        ]
        entries.append(np.rec.fromarrays(fields, ENTRY_DTYPE))
        ids.append(batch_ids)
        if sum(map(len, ids)) >= segment_tokens:
            yield np.concatenate(entries), np.concatenate(ids)
            entries, ids = [], []
    if ids:
        yield np.concatenate(entries), np.concatenate(ids)


def _open_segment(
    file: pa.NativeFile, offset: int
) -> tuple[np.ndarray, direct_codes.Reader]:
    header = file.read_at(8, offset)
    if header[:4] != MAGIC:
        raise ValueError(f"No token segment starts at byte {offset}")
    size = int.from_bytes(header[4:], "little") * ENTRY_DTYPE.itemsize
    entries = np.frombuffer(file.read_at(size, offset + 8), ENTRY_DTYPE)
    return entries, direct_codes.Reader(file.read_at, offset + 8 + size)


def _doc_ids(entries: np.ndarray) -> pa.Array:
    return pa.array(entries["doc_id"].copy(), mask=entries["id_is_null"].copy())
