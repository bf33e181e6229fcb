"""Weighted MinHash signatures using DartMinHash (Christiani, 2020), for word shingles weighted by their counts.

Each shingle defines a weight-by-time plane. A document containing the shingle ``n`` times covers the plane's first
``n`` unit columns. Hashing places a Poisson-distributed number of darts in each unit square, identically for all
documents, and assigns each dart to a signature coordinate. For each coordinate, a document keeps the earliest dart in
its regions, so two signatures match on a coordinate with probability equal to the weighted Jaccard similarity.
The cost is the number of shingles plus about ``k log k`` darts, versus ``k`` hashes per shingle for standard MinHash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import nth_hash, concat_ranges, mix64
from riskloom.llm.words import hash_texts, ngram_hashes, split_words

DARTS_PER_COORDINATE = 3
_TIME_BITS = 40
_COORDINATE_BITS = 64 - _TIME_BITS
# Lookup table of Poisson(1) dart counts, indexed by the top 16 bits of a unit square's hash.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class Regions:
    """The unit columns covered by each text, stored as one hash per shingle occurrence.

    The weighted Jaccard similarity of two texts equals the unweighted Jaccard similarity of their columns.
    """

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Regions":
        """Build regions from lowercased, whitespace-delimited words. A text with too few words forms one shingle."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        token_hashes = hash_texts(pc.utf8_lower(words.dictionary))[
            words.indices.to_numpy()
        ]
        shingles, offsets = ngram_hashes(token_hashes, offsets, shingle_words)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
        is_first[offsets] = True
        return cls(
            nth_hash(shingles, concat_ranges(0, np.diff(np.flatnonzero(is_first)))),
            offsets,
        )

    @property
    def weights(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.offsets[index] : self.offsets[index + 1]]

    def digests(self) -> np.ndarray:
        """Return two 64-bit hashes per text. Texts with the same shingles and counts get the same digest."""
        halves = (self.columns, mix64(self.columns))
        return np.column_stack(
            [np.add.reduceat(half, self.offsets[:-1]) for half in halves]
        )


def compute_signatures(regions: Regions, length: int) -> np.ndarray:
    """Compute one signature row per text, holding the earliest dart time for each coordinate."""
    sentinel = np.iinfo(np.uint64).max
    weights = regions.weights
    signatures = np.full((len(weights), length), sentinel, np.uint64)
    # Use longer time spans for low-weight texts so that every text gets enough darts per iteration.
    spans = -(-DARTS_PER_COORDINATE * length // weights)
    pending, iteration = np.arange(len(weights)), 0
    while len(pending):
        text_indices = np.repeat(pending, weights[pending])
        columns = regions.columns[
            concat_ranges(regions.offsets[pending], weights[pending])
        ]
        column_spans = spans[text_indices]
        time_steps = concat_ranges(iteration * column_spans, column_spans)
        square_hashes = nth_hash(np.repeat(columns, column_spans), time_steps)
        dart_counts = _POISSON_DART_COUNTS[
            (square_hashes >> 48).astype(np.intp)
        ].astype(np.intp)
        darts = nth_hash(
            np.repeat(square_hashes, dart_counts), concat_ranges(0, dart_counts)
        )
        coordinates = (((darts >> _TIME_BITS) * length) >> _COORDINATE_BITS).astype(
            np.intp
        )
        times = np.repeat(time_steps.astype(np.uint64) << _TIME_BITS, dart_counts) | (
            darts & (2**_TIME_BITS - 1)
        )
        np.minimum.at(
            signatures.ravel(),
            np.repeat(np.repeat(text_indices * length, column_spans), dart_counts)
            + coordinates,
            times,
        )
        pending = pending[(signatures[pending] == sentinel).any(axis=1)]
        iteration = iteration + 1
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute one signed 64-bit LSH key per text and band. Different bands produce different keys."""
    coordinate_hashes = nth_hash(signatures, np.arange(signatures.shape[1]))
    return (
        coordinate_hashes.reshape(len(signatures), bands, -1)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
