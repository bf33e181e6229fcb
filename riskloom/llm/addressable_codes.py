"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level k stores the bit-packed k-th chunks of all values
that have one, plus a continuation bitmap. The number of set bits before a value's bit (its *rank*) is its index in the
next level. A rank directory reduces this to one popcount, so a lookup reads a few words and decodes no other values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

MAX_LEVELS = 4
WORDS_PER_BLOCK = 4
# Cost of one continuation bit, including the amortised 32-bit count per block and 8-bit count per word.
_BITS_PER_FLAG = 1 + 32 / (64 * WORDS_PER_BLOCK) + 8 / 64
_PACK_VALUES = 2**16
_LEVEL_TYPES = ("u1", "<u8", "<u4", "u1")


@dataclass(frozen=True)
class Level:
    """Packed ``width``-bit ``chunks``, with the continuation bitmap ``goes_on`` and its rank directory.

    ``block_ranks`` counts the set bits before each block of words, and ``word_ranks`` counts those before each word
    within its block. The last level has no continuation bits.
    """

    width: int
    chunks: np.ndarray
    goes_on: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int, has_next: np.ndarray) -> "Level":
        packed = [
            _pack_bits(values[start : start + _PACK_VALUES], width)
            for start in range(0, len(values), _PACK_VALUES)
        ]
        # A padding block allows a rank query at the end position; a padding word lets the last chunk be read as a word.
        words = np.zeros(
            (len(has_next) // (64 * WORDS_PER_BLOCK) + 1) * WORDS_PER_BLOCK, "<u8"
        )
        bitmap = np.packbits(has_next, bitorder="little")
        words.view("u1")[: len(bitmap)] = bitmap
        popcounts = np.bitwise_count(words)
        ranks = (np.cumsum(popcounts, dtype="<u4") - popcounts).reshape(
            -1, WORDS_PER_BLOCK
        )
        chunks = np.concatenate([*packed, np.zeros(8, "u1")])
        return cls(
            width,
            chunks,
            words,
            ranks[:, 0].copy(),
            (ranks - ranks[:, :1]).astype("u1").ravel(),
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_at_byte = np.ndarray(len(self.chunks) - 7, "<i8", self.chunks, strides=1)
        bit_offsets = indices * self.width
        return (
            word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        )

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.goes_on.view("u1")[indices >> 3] >> (indices & 7).astype("u1") & 1
        ).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        word_idx = indices >> 6
        lower_bits = self.goes_on[word_idx] & (
            np.uint64(1) << (indices & 63).astype(np.uint64)
        ) - np.uint64(1)
        return (
            self.block_ranks[word_idx // WORDS_PER_BLOCK].astype(int)
            + self.word_ranks[word_idx]
            + np.bitwise_count(lower_bits)
        )


@dataclass(frozen=True)
class AddressableCodes:
    """A compressed sequence of fewer than 2^32 unsigned 32-bit integers. Smaller values use fewer bits."""

    levels: tuple[Level, ...]

    @classmethod
    def encode(cls, values: np.ndarray) -> "AddressableCodes":
        levels = []
        remaining = np.ascontiguousarray(values, "<u4")
        *widths, last_width = find_optimal_widths(remaining)
        for width in widths:
            has_next = remaining >= 1 << width
            levels.append(Level.of(remaining, width, has_next))
            remaining = remaining[has_next] >> width
        return cls((*levels, Level.of(remaining, last_width, np.zeros(0, bool))))

    @classmethod
    def from_sections(cls, sections: Sequence[np.ndarray]) -> "AddressableCodes":
        """Create a zero-copy view over the buffers returned by :meth:`sections`."""
        widths, *level_sections = sections
        buffers = iter(level_sections)
        return cls(
            tuple(
                Level(width, *(next(buffers).view(dtype) for dtype in _LEVEL_TYPES))
                for width in widths.tolist()
            )
        )

    def sections(self) -> list[np.ndarray]:
        """Return the chunk widths, followed by each level's chunks, bitmap and two rank tables."""
        level_buffers = (
            (level.chunks, level.goes_on, level.block_ranks, level.word_ranks)
            for level in self.levels
        )
        return [
            np.array([level.width for level in self.levels], "u1"),
            *(buf for buffers in level_buffers for buf in buffers),
        ]

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices, which may be in any order."""
        values = self.levels[0].chunks_at(indices)
        pending = np.arange(len(indices))
        shift = 0
        for level, next_level in zip(self.levels, self.levels[1:]):
            has_next = level.continues(indices)
            pending = pending[has_next]
            indices = level.rank(indices[has_next])
            shift = shift + level.width
            values[pending] |= next_level.chunks_at(indices) << shift
        return values

    def between(self, start: int, end: int, depth: int = 0) -> np.ndarray:
        """Decode the range ``[start, end)``. Its chunks are contiguous, so each level needs only one rank query."""
        level = self.levels[depth]
        indices = np.arange(start, end)
        values = level.chunks_at(indices)
        if depth + 1 < len(self.levels):
            pending, (next_start,) = np.flatnonzero(
                level.continues(indices)
            ), level.rank(np.array([start]))
            values[pending] |= (
                self.between(next_start, next_start + len(pending), depth + 1)
                << level.width
            )
        return values


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimise the encoded size, using at most ``MAX_LEVELS`` levels."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(int(np.count_nonzero(values >= 1 << bit)) for bit in range(1, max_bits)),
    ]

    @cache
    def minimise_cost(bit: int, levels_left: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(counts_by_bit[bit] * (max_bits - bit), (max_bits - bit,))]
        for width in range(1, max_bits - bit if levels_left > 1 else 0):
            cost, widths = minimise_cost(bit + width, levels_left - 1)
            candidates.append(
                (cost + counts_by_bit[bit] * (width + _BITS_PER_FLAG), (width, *widths))
            )
        return min(candidates)

    return minimise_cost(0, MAX_LEVELS)[1]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest ``width`` bits of each value into a contiguous byte array."""
    bits = np.unpackbits(values.view("u1"), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little")
