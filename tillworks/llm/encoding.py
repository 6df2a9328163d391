"""Encode text to token IDs with the ``tokenizers`` library, caching the IDs of frequent words.

Common BPE tokenizers pre-tokenize text into words and never merge across word boundaries. Text can
therefore be split wherever the pre-tokenizer is guaranteed to split it, and the IDs of each segment
cached. This produces the same IDs as the library at a fraction of the cost. Other tokenizers fall
back to encoding whole texts.
"""

import json
import os
import string
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillworks.llm.tasks import to_binary_array, flatten_bytes, lengths_to_offsets

# Maximum bytes of segment text in each Python worker's LRU cache.
MEMO_BYTES = 12 * 2**20

# Tokenizer steps that neither read nor modify text across segment boundaries.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Text is split between a visible character and whitespace, and between a letter and punctuation.
_VISIBLE, _LETTER = 1, 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents, a few megabytes regardless of corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    Attributes:
        id_type: the narrowest little-endian dtype that holds every token ID.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        max_id = max(self.tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        config = json.loads(definition)
        self._opens = (
            _build_boundary_table(config) if _splits_at_words(config) else None
        )
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated IDs and per-text offsets, ending each text with ``eos_id`` if set."""
        if self._opens is None:
            ids, offsets = self._encode_whole(texts)
        else:
            data, text_offsets = flatten_bytes(texts)
            boundaries = self._cuts(data, text_offsets)
            segments = to_binary_array(data, boundaries).dictionary_encode()
            encoded_segments = self._recall(segments.dictionary).take(segments.indices)
            id_bytes, segment_offsets = flatten_bytes(encoded_segments)
            ids = id_bytes.view(self.id_type)
            offsets = (
                segment_offsets[np.searchsorted(boundaries, text_offsets)]
                // ids.itemsize
            )
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        required_flags, single_flags, lead_flags, trail_flags = (
            np.frombuffer(raw.translate(table), np.uint8)
            for table in (self._opens, _SINGLE_BYTES, _LEAD_BYTES, _TRAIL_BYTES)
        )
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[2:-1] = required_flags[2:] & (
            single_flags[1:-1] | (lead_flags[:-2] & trail_flags[1:-1])
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token IDs of distinct segments, encoding misses and updating the LRU cache."""
        positions = pc.index_in(self._pieces, value_set=segments)
        is_miss = np.ones(len(segments), bool)
        is_miss[hit_indices := positions.drop_null().to_numpy()] = False
        new_ids = to_binary_array(*self._encode_whole(segments.filter(is_miss)))
        order = np.empty(len(segments), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(segments)
        )
        ids = pa.concat_arrays(
            [self._piece_ids.filter(positions.is_valid()), new_ids]
        ).take(order)

        is_unused = positions.is_null()
        cache_keys = pa.concat_arrays([segments, self._pieces.filter(is_unused)])
        n_cached = (
            np.searchsorted(flatten_bytes(cache_keys)[1], MEMO_BYTES, side="right") - 1
        )
        self._pieces = cache_keys[:n_cached]
        self._piece_ids = pa.concat_arrays([ids, self._piece_ids.filter(is_unused)])[
            :n_cached
        ]
        return ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize in small batches, because encodings use far more memory than the input text."""
        texts = texts.cast(pa.large_string())
        batch_starts = np.unique(
            flatten_bytes(texts)[1][:-1] // 2**12, return_index=True
        )[1]
        ids, lengths = [np.empty(0, self.id_type)], []
        for start, end in pairwise([*batch_starts, len(texts)]):
            batch = texts[start:end].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self.id_type))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), lengths_to_offsets(lengths)


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the per-process encoder, single-threaded by default. Its cache outlives each task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _splits_at_words(config: dict) -> bool:
    """Return whether a tokenizer is known to split at every segment boundary `Encoder` uses."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *earlier_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in LOCAL_NORMALIZERS for step in normalizers)
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and earlier_steps
        == ([] if last_step.get("use_regex", True) else [WORD_SPLIT_CONFIG])
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
            for token in config["added_tokens"]
        )
    )


def _build_boundary_table(config: dict) -> bytes:
    """Map each byte to the class it must follow to start a segment. Never split added tokens."""
    reserved = {char for token in config["added_tokens"] for char in token["content"]}
    required = dict.fromkeys(" \t\r\n", _VISIBLE) | dict.fromkeys(
        string.punctuation, _LETTER
    )
    return bytes(
        0 if chr(byte) in reserved else required.get(chr(byte), 0)
        for byte in range(256)
    )


def _byte_table(visible: range, letters: bytes) -> bytes:
    return bytes(
        _VISIBLE * (byte in visible) + _LETTER * (byte in letters)
        for byte in range(256)
    )


# Conservative class flags for single-byte characters and for both bytes of two-byte UTF-8 ones.
# The listed lead bytes cover accented Latin and Cyrillic letters, as well as × and ÷.
_SINGLE_BYTES = _byte_table(range(0x21, 0x7F), string.ascii_letters.encode())
_LEAD_BYTES = _byte_table(range(0xC3, 0xE0), b"\xc3\xc5\xd0\xd1")
_TRAIL_BYTES = _byte_table(
    range(0x80, 0xC0), bytes(set(range(0x80, 0xC0)) - set("×÷".encode()))
)
