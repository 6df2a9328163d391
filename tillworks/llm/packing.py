"""Pack documents into training sequences so that similar documents share a context.

Each document's hashed token counts are projected to a few dimensions. A Hilbert curve through that
space preserves locality, so sorting by Hilbert index groups similar documents without a
nearest-neighbour search. The sorted token stream is split into sequences, all full except the last.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from tillworks.llm.corpus import select_texts
from tillworks.llm.encoding import encoder_for, broadcast_tokenizer
from tillworks.llm.tasks import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_batches,
    split_batches,
)
from tillworks.operators.frames import explode_range
from tillworks.operators.joins import lookup
from tillworks.operators.running import with_range_blocks, with_preceding_aggregates
from tillworks.sources.scratch import materialize

HASH_BUCKETS = 512
DIMENSIONS, BITS_PER_DIMENSION = 4, 15


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    sequence_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and chunk them at sequence boundaries.

    Returns one row per chunk with ``doc_id``, ``copy``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian
    unsigned 32-bit integers. The result does not depend on how the input is partitioned.

    Null or empty texts produce only the EOS token, and long texts span multiple sequences. Ties in
    Hilbert index are broken by ``doc_id``, nulls first. Duplicate rows (e.g. from upsampling) are
    each packed, with ``copy`` 0, 1, ...; sorting by ``copy`` first keeps duplicates apart. Other
    columns are ignored, and empty input produces empty output.
    """
    encoded = materialize(_encode_documents(docs, tokenizer, eos_id, seed))
    order_cols = ["copy", "curve_key", "doc_id", "fingerprint"]
    unique_docs = encoded.groupBy(*order_cols[1:], "doc_tokens").agg(
        F.min("row").alias("row"), count("*").alias("n_copies")
    )
    copies = explode_range(unique_docs, lit(0), col("n_copies") - 1, "copy")
    sums = {"position": col("doc_tokens")}
    positions = with_preceding_aggregates(
        with_range_blocks(copies, order_cols), [], order_cols, sums=sums
    )
    # Only narrow metadata rows were sorted. The token ids are shuffled just once, in this join.
    stream = lookup(positions, encoded.select("row", "ids"), ["row"])
    return map_batches(
        stream,
        lambda batches: _split_at_sequence_boundaries(batches, sequence_length),
        "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids binary",
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``.

    Each row has ``ids``, ``n_tokens``, and its chunks' ``doc_ids`` and ``offsets``. A short
    sequence is right-padded with ``pad_id`` unless its length is a power of two.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(token_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def project(token_ids: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """Map each document to a Hilbert grid cell by random projection. Documents must be non-empty.

    A document's vector holds the square roots of its token counts per hash bucket. All sums are
    over integer values, so the result does not depend on how documents are batched.
    """
    rng = np.random.RandomState(seed)
    signs = [
        rng.permutation([1.0, -1.0] * (HASH_BUCKETS // 2)) for _ in range(DIMENSIONS)
    ]
    token_to_bucket = rng.randint(HASH_BUCKETS, size=int(token_ids.max()) + 1)
    n_docs = len(offsets) - 1
    flat_indices = (
        np.repeat(np.arange(n_docs) * HASH_BUCKETS, np.diff(offsets))
        + token_to_bucket[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=n_docs * HASH_BUCKETS).reshape(
        n_docs, HASH_BUCKETS
    )
    vectors = np.floor(16 * np.sqrt(counts))
    scores = (
        vectors @ np.transpose(signs) / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    # Scores are roughly standard normal, so this sigmoid spreads them fairly evenly over the grid.
    unit_coords = (1 + scores / np.sqrt(1 + scores**2)) / 2
    return (unit_coords * (2**BITS_PER_DIMENSION - 1)).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute each cell's Hilbert index (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _encode_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, seed: int
) -> DataFrame:
    """Tokenize each document and compute its Hilbert index.

    Token ids use the narrowest integer type that fits the vocabulary.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            token_ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], eos_id
            )
            keys = hilbert_keys(project(token_ids, offsets, seed), BITS_PER_DIMENSION)
            fingerprints = [
                xxhash.xxh3_64_intdigest(tokens) >> 1
                for tokens in np.split(token_ids, offsets[1:-1])
            ]
            yield [
                batch["doc_id"],
                fingerprints,
                keys,
                np.diff(offsets),
                to_binary_array(token_ids, offsets),
            ]

    schema = "doc_id bigint, fingerprint bigint, curve_key bigint, doc_tokens bigint, ids binary"
    encoded = map_batches(select_texts(docs), encode_batches, schema)
    return encoded.withColumn("row", monotonically_increasing_id())


def _split_at_sequence_boundaries(
    batches: Batches, sequence_length: int
) -> Iterator[list]:
    """Split documents into chunks wherever they cross a sequence boundary in the token stream."""
    for batch in split_batches(batches, "ids"):
        doc_start = batch["position"].to_numpy()
        doc_length = batch["doc_tokens"].to_numpy()
        first_sequence = doc_start // sequence_length
        n_chunks = (doc_start + doc_length - 1) // sequence_length - first_sequence + 1
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        sequence_id = (
            first_sequence[doc_idx]
            + np.arange(len(doc_idx))
            - np.searchsorted(doc_idx, doc_idx)
        )
        chunk_start = np.maximum(doc_start[doc_idx], sequence_id * sequence_length)
        chunk_length = (
            np.minimum(
                (doc_start + doc_length)[doc_idx], (sequence_id + 1) * sequence_length
            )
            - chunk_start
        )
        data, _ = flatten_bytes(batch["ids"])
        token_ids = data.view(f"<u{len(data) // doc_length.sum()}").astype("<u4")
        yield [
            batch["doc_id"].take(doc_idx),
            batch["copy"].take(doc_idx),
            chunk_start - doc_start[doc_idx],
            chunk_length,
            doc_length[doc_idx],
            sequence_id,
            chunk_start % sequence_length,
            to_binary_array(token_ids, np.append(0, np.cumsum(chunk_length))),
        ]
