"""Vectorized word shingling (as 64-bit hashes) and MinHash signatures for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.tasks import flatten_bytes, lengths_to_offsets

SIGNATURE_SIZE = 128


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array plus per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces a single
    shingle, and a text with no words produces none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    n_words = np.bincount(
        pc.list_parent_indices(split).filter(is_word), minlength=len(texts)
    )

    # Zero-pad each text so that a short one still fills a complete shingle.
    pad_indices = np.repeat(np.cumsum(n_words), width - 1)
    padded = np.insert(hashes[words.indices.to_numpy()], pad_indices, 0)
    n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    offsets = lengths_to_offsets(n_windows)
    shifts = np.repeat(
        (lengths_to_offsets(n_words + width - 1) - offsets)[:-1], n_windows
    )
    starts = np.arange(offsets[-1]) + shifts
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = mix64(shingles + padded[starts + step])

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Compute each set's MinHash over `SIGNATURE_SIZE` permutations, keeping 16 bits of each."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    hashes32 = shingles.astype(np.uint32)
    factors = (
        np.random.RandomState(seed).randint(2**32, size=SIGNATURE_SIZE, dtype=np.uint32)
        | 1
    )
    minima = np.zeros((len(is_nonempty), SIGNATURE_SIZE), np.uint16)
    minima[is_nonempty] = np.transpose(
        [np.minimum.reduceat(hashes32 * a, starts) for a in factors]
    )
    return minima


def read_signatures(column: pa.Array) -> np.ndarray:
    """Decode a binary column into a matrix with one MinHash signature per row."""
    return flatten_bytes(column)[0].view(np.uint16).reshape(-1, SIGNATURE_SIZE)
