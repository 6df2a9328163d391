"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of token IDs.

Each ID is replaced by its frequency rank, which is split into chunks of bits, least significant
first. Level 0 holds the first chunk of every value, level 1 the second chunk of those that have
one, and so on. A continuation bitmap per level marks the values that have another chunk, and a rank
directory of its cumulative popcounts maps a position in one level to the position in the next.
Looking up any ID therefore takes only a few small reads.

Layout, little-endian::

    u32 n_symbols, u32 n_levels, (u32 width, u32 n_chunks) per level, u32 id per rank,
    then per level its packed chunks and, on all but the last, its bitmap and its u32 directory
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

U32, U64 = np.dtype("<u4"), np.dtype("<u8")
MAX_WIDTH = 8
# Number of bitmap bits covered by each rank directory entry.
RANK_STEP = 512


def encode(ids: np.ndarray) -> bytes:
    """Encode a sequence of fewer than 2**32 token IDs."""
    counts = np.bincount(ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(len(counts), ids.dtype)
    rank_by_id[symbols] = np.arange(len(symbols))
    values = rank_by_id[ids]
    widths = find_optimal_widths(counts[symbols])

    header, body = [len(symbols), len(widths)], [symbols.astype(U32)]
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        body.append(_pack((values & (2**width - 1)).astype(np.uint8), width))
        if level < len(widths):
            values = values >> width
            has_next = values != 0
            bitmap = np.packbits(
                _pad_to_multiple(has_next, RANK_STEP), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap.view(U64))
                .reshape(-1, RANK_STEP // 64)
                .sum(axis=1)
            )
            body += [bitmap, (np.cumsum(popcounts) - popcounts).astype(U32)]
            values = values.compress(has_next)
    return b"".join(part.tobytes() for part in [np.array(header, U32), *body])


def find_optimal_widths(counts: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize the encoded size, given the count of each rank."""
    n_bits = max(len(counts) - 1, 1).bit_length()

    @cache
    def find_best_split(bit: int) -> tuple[float, tuple[int, ...]]:
        n_chunks = int(counts[2**bit if bit else 0 :].sum())
        bits_left = n_bits - bit
        candidates = (
            [(n_chunks * bits_left, (bits_left,))] if bits_left <= MAX_WIDTH else []
        )
        for width in range(1, min(bits_left, MAX_WIDTH + 1)):
            cost, widths = find_best_split(bit + width)
            candidates.append(
                (cost + n_chunks * (width + 1 + 32 / RANK_STEP), (width, *widths))
            )
        return min(candidates)

    return find_best_split(0)[1]


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class Reader:
    """Random access, via ``read(size, offset)``, to encoded IDs starting at byte ``offset``."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0):
        self._read = read
        n_symbols, n_levels = self._array(offset, 2, U32).tolist()
        level_headers = (
            self._array(offset + 8, 2 * n_levels, U32).reshape(-1, 2).tolist()
        )
        offset += 8 + 8 * n_levels
        self._symbols = self._array(offset, n_symbols, U32)
        offset += 4 * n_symbols
        self._levels = []
        for width, n_chunks in level_headers:
            n_blocks = -(-n_chunks // RANK_STEP)
            bitmap_offset = offset + -(-n_chunks // 8) * width
            directory_offset = bitmap_offset + n_blocks * RANK_STEP // 8
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + 4 * n_blocks

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode only the IDs at positions ``[start, stop)``."""
        return self._symbols[self._values(self._levels, start, stop)]

    def _values(self, levels: list[_Level], start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, U32)
        level, *next_levels = levels
        first_group = start // 8
        n_groups = -(-stop // 8) - start // 8
        selection = slice(start - 8 * first_group, stop - 8 * first_group)
        packed = self._array(
            level.chunks_at + first_group * level.width, n_groups * level.width
        )
        values = _unpack(packed, level.width)[selection].astype(U32)
        if next_levels:
            bits = np.unpackbits(
                self._array(level.bitmap_at + first_group, n_groups), bitorder="little"
            )
            continued = np.flatnonzero(bits[selection].view(bool))
            next_start = self._rank(level, start)
            values[continued] |= (
                self._values(next_levels, next_start, next_start + len(continued))
                << level.width
            )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        """Count the set bits before ``position`` in the level's continuation bitmap."""
        block, bit_offset = divmod(position, RANK_STEP)
        bits = self._read(RANK_STEP // 8, level.bitmap_at + block * RANK_STEP // 8)
        base_rank = int(self._array(level.directory_at + 4 * block, 1, U32)[0])
        return base_rank + (int.from_bytes(bits, "little") % 2**bit_offset).bit_count()

    def _array(
        self, offset: int, count: int, dtype: np.dtype | type = np.uint8
    ) -> np.ndarray:
        return np.frombuffer(
            self._read(count * np.dtype(dtype).itemsize, offset), dtype
        )


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of eight one-byte chunks into ``width`` bytes."""
    words = _restride(_pad_to_multiple(chunks, 8).view(U64), width, old=8, new=width)
    return words.view(np.uint8).reshape(-1, 8)[:, :width]


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = (
        np.pad(packed.reshape(-1, width), ((0, 0), (0, 8 - width))).view(U64).ravel()
    )
    return _restride(words, width, old=width, new=8).view(np.uint8)


def _restride(words: np.ndarray, width: int, old: int, new: int) -> np.ndarray:
    """Change the stride of the eight fields in each word from ``old`` bits to ``new`` bits."""
    return sum(
        ((words >> old * field) & (2**width - 1)) << new * field for field in range(8)
    )
