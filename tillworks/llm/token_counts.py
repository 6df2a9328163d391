"""Exact token counts, including for documents too long to encode in a single call.

A long text is split into chunks that overlap at each chunk boundary (``seam``) and are encoded in
parallel. A chunk may start misaligned with the tokenization of the full text, so its first tokens
may be wrong. However, a tokenizer splits words left to right and only merges within a word. If the
left chunk is aligned, any word boundary it finds well before its end is correct. If the right chunk
has a word boundary at the same character (a splice point), it is also aligned from there on. The
first chunk is always aligned, so every splice is correct by induction.
If any overlap has no common splice point, the text is retried with a larger overlap.
"""

from collections.abc import Iterator

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    col,
    count,
    count_if,
    isnull,
    length,
    map_from_arrays,
    octet_length,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)
from tokenizers import Tokenizer

from tillworks.llm.corpus import select_texts
from tillworks.llm.encoding import encoder_for, broadcast_tokenizer
from tillworks.llm.tasks import (
    Batches,
    flatten_bytes,
    map_batches,
    split_batches,
    repartition_for_compute,
)
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import ScratchFolder

# Overlap multiplier for retrying texts whose chunks could not be spliced.
RETRY_GROWTH_FACTOR = 8
# Characters the pre-tokenizer pattern may read past a boundary, on top of the longest added token.
LOOKAHEAD = 4
# Characters that Unicode normalization may combine with the preceding character.
_COMBINING = regex.compile(r"[\p{M}\p{NFKC_QC=Maybe}]")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 2**15, overlap: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, as if ``text`` were encoded whole.

    Special tokens are not added, and null or empty text counts as 0. Every row gets a result
    regardless of its id, and other columns are ignored. Duplicate long texts are encoded once.
    A text with no word boundaries falls back to a single chunk.

    Args:
        tokenizer_path: path to a tokenizer file for the ``tokenizers`` library.
        chunk_chars: characters between chunk boundaries. Texts up to this length are not split.
        overlap: initial number of characters a chunk extends past each of its boundaries.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = select_texts(docs)
    is_long = length("text") > chunk_chars
    long_texts = texts.filter(is_long).withColumn("digest", unhex(sha2("text", 256)))

    def count_short_texts(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            _, offsets = encoder_for(tokenizer_bc.value).encode(batch["text"])
            yield [
                batch["doc_id"],
                np.diff(flatten_bytes(batch["text"])[1]),
                np.diff(offsets),
            ]

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    sizes = long_texts.select(
        "doc_id", octet_length("text").cast("bigint").alias("n_bytes"), "digest"
    )
    long_counts = lookup(
        sizes,
        _count_long_texts(long_texts, tokenizer_bc, chunk_chars, overlap),
        ["digest"],
    )
    return map_batches(texts.filter(~is_long), count_short_texts, schema).union(
        long_counts.drop("digest")
    )


def _count_long_texts(
    texts: DataFrame, tokenizer_bc: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Compute ``n_tokens`` per ``digest``, retrying failed texts with a growing overlap."""
    scratch = ScratchFolder(texts.sparkSession)
    results = []
    pending = texts
    while True:
        stride = max(stride, 2 * overlap)
        splice_points = _encode_chunks(
            _split_into_chunks(pending, stride, overlap), tokenizer_bc, stride, overlap
        )
        failed = isnull("n_tokens")
        counts, metrics = scratch.keep_measured(
            _merge_chunk_counts(splice_points), n_failed=count_if(failed)
        )
        results.append(counts.filter(~failed))
        if not metrics["n_failed"]:
            return union_all(results)
        pending = lookup(texts, counts.filter(failed), ["digest"], "left_semi")
        overlap *= RETRY_GROWTH_FACTOR


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into deduplicated chunks. Chunk ``n`` spans boundaries ``n`` to ``n + 1``."""

    def split_texts(batches: Batches) -> Iterator[Iterator]:
        for batch in split_batches(batches, "text"):
            chunks = [
                (
                    digest,
                    pos // stride,
                    len(text),
                    text[max(pos - overlap, 0) : pos + end_offset],
                )
                for digest, text in zip(*batch.to_pydict().values(), strict=True)
                for pos in range(0, len(text), stride)
            ]
            yield map(list, zip(*chunks, strict=True))

    end_offset = stride + overlap
    schema = "digest binary, number bigint, n_chars bigint, text string"
    chunks = map_batches(texts.select("digest", "text"), split_texts, schema)
    return repartition_for_compute(chunks.distinct(), "digest", "number")


def _encode_chunks(
    chunks: DataFrame, tokenizer_bc: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Encode each chunk and emit the candidate splice points near both of its boundaries.

    ``places`` holds their character offsets, and ``before`` the chunk's token count before each.
    """

    def encode_chunk(digest: bytes, number: int, n_chars: int, text: str) -> Iterator:
        tokenizer = encoder_for(tokenizer_bc.value).tokenizer
        start = max(number * stride - overlap, 0)
        offsets, counts = _find_splice_points(tokenizer, text, start, n_chars)
        for boundary in (number, number + 1):
            pos = min(boundary * stride, n_chars)
            in_overlap = np.abs(offsets - pos) <= (overlap if 0 < pos < n_chars else 0)
            yield digest, boundary, boundary > number, offsets[in_overlap], counts[
                in_overlap
            ]

    def encode_partition(batches: Batches) -> Iterator[Iterator]:
        for batch in split_batches(batches, "text"):
            rows = [row for chunk in batch.to_pylist() for row in encode_chunk(**chunk)]
            yield map(list, zip(*rows, strict=True))

    schema = "digest binary, seam bigint, ends boolean, places array<bigint>, before array<bigint>"
    return map_batches(chunks, encode_partition, schema)


def _find_splice_points(
    tokenizer: Tokenizer, chunk: str, start: int, n_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's splice points as full-text offsets, and its token count before each."""
    encoding = tokenizer.encode(chunk, add_special_tokens=False)
    token_starts, token_ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    counts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
    offsets = token_starts[counts]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = LOOKAHEAD + max((len(token.content) for token in added_tokens), default=0)
    combining_offsets = (
        [] if chunk.isascii() else [m.start() for m in _COMBINING.finditer(chunk)]
    )
    is_stable = (
        (np.minimum(offsets, len(chunk) - offsets) >= margin)
        & (token_ends[counts - 1] <= offsets)
        & ~np.isin(offsets, combining_offsets)
    )
    offsets = offsets[is_stable] + start
    counts = counts[is_stable]
    if start == 0:
        offsets = np.append(0, offsets)
        counts = np.append(0, counts)
    if start + len(chunk) == n_chars:
        offsets = np.append(offsets, n_chars)
        counts = np.append(counts, len(encoding))
    return offsets, counts


def _merge_chunk_counts(splice_points: DataFrame) -> DataFrame:
    """Aggregate ``n_tokens`` per ``digest``, or null if any overlap has no common splice point.

    A chunk contributes the tokens between its two splice points. Each boundary therefore adds the
    left chunk's token count at the splice point and subtracts the right chunk's.
    """

    def candidates_for(is_left: bool) -> Column:
        return F.max(when(col("ends") == is_left, struct("places", "before")))

    def tokens_before(side: str) -> Column:
        return try_element_at(
            map_from_arrays(f"{side}.places", f"{side}.before"), splice_pos
        )

    by_boundary = splice_points.groupBy("digest", "seam")
    boundaries = by_boundary.agg(
        candidates_for(True).alias("left"), candidates_for(False).alias("right")
    )
    splice_pos = array_min(array_intersect("left.places", "right.places"))
    contribution = (
        when(isnull("left"), 0)
        .when(isnull("right"), array_max("left.before"))
        .otherwise(tokens_before("left") - tokens_before("right"))
    )
    total = when(count(contribution) == count("*"), F.sum(contribution))
    return boundaries.groupBy("digest").agg(total.alias("n_tokens"))
