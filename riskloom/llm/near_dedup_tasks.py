"""Executor-side ``mapInArrow`` functions for near-duplicate detection on blocks and tiles of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    matrix_from_binary,
    matrix_to_binary,
    matrix_to_lists,
    to_lists,
    rebatch_by_key,
)
from riskloom.llm.dart_minhash import Regions, compute_band_keys, compute_signatures
from riskloom.llm.words import split_batches

SCREEN_ROWS = 32
LINKS_PER_BATCH = 10_000
# Allows for floating-point error, so that a similarity exactly at the threshold still matches.
ROUNDING_TOLERANCE = 1e-9


def sketch(
    batches: Iterable[pa.RecordBatch], shingle_words: int, bands: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Compute each document's content digest, weight, band keys and signature (truncated to one byte per position)."""
    for batch in split_batches(batches):
        regions = Regions.of(batch["text"], shingle_words)
        signatures = compute_signatures(regions, length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": matrix_to_binary(regions.digests()),
                "weight": regions.weights,
                "signature": matrix_to_binary(signatures.astype(np.uint8)),
                "buckets": matrix_to_lists(compute_band_keys(signatures, bands)),
            }
        )


def list_columns(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's id with the hashes of all its shingle occurrences."""
    for batch in split_batches(batches):
        regions = Regions.of(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "columns": to_lists(regions.columns.view(np.int64), regions.offsets),
            }
        )


def screen_tiles(
    batches: Iterable[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks that each document must probe because they contain a similar signature.

    Rows flagged ``seeks`` form a tile's left side. They are compared with the right side, or with each other if the
    right side is empty.
    """
    for table, tiles in rebatch_by_key(batches, "tile"):
        ids, blocks, components, is_left = (
            table[name].to_numpy() for name in ("doc_id", "block", "component", "seeks")
        )
        signatures = matrix_from_binary(table["signature"], "u1")
        probes = set()
        for tile in tiles:
            rows = np.arange(tile.start, tile.stop)
            left = rows[is_left[tile]]
            right = left if len(left) == len(rows) else rows[~is_left[tile]]
            right_signatures = signatures[right]
            for chunk in np.split(left, range(SCREEN_ROWS, len(left), SCREEN_ROWS)):
                is_eligible = (components[chunk, None] != components[right]) & (
                    blocks[chunk, None] != blocks[right]
                )
                agreement = (
                    (signatures[chunk, None] == right_signatures)
                    .view(np.uint8)
                    .sum(axis=2, dtype=np.uint16)
                )
                is_candidate = is_eligible & (agreement >= min_agreement)
                # In each pair, the document with the higher block id probes the other's block.
                left_is_probe = blocks[chunk, None] > blocks[right]
                probes |= _find_block_probes(
                    is_candidate & left_is_probe, ids[chunk], blocks[right]
                )
                probes |= _find_block_probes(
                    (is_candidate & ~left_is_probe).T, ids[right], blocks[chunk]
                )
        if probes:
            yield pa.record_batch(dict(zip(("doc_id", "block"), zip(*probes))))


def _find_block_probes(
    mask: np.ndarray, ids: np.ndarray, blocks: np.ndarray
) -> set[tuple[int, int]]:
    target_blocks = set(blocks[mask.any(axis=0)].tolist())
    return {
        (doc_id, block)
        for block in target_blocks
        for doc_id in ids[mask[:, blocks == block].any(axis=1)].tolist()
    }


def compare_in_blocks(
    batches: Iterable[pa.RecordBatch],
    shingle_words: int,
    threshold: float,
    among_residents: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges to connect similar documents. Rows must be sorted by block, with probes last.

    Only one block's index is held in memory at a time; probes are streamed against it.
    """

    def iter_documents() -> Iterator[tuple]:
        for batch in split_batches(batches):
            shingles = map(
                Regions.of(batch["text"], shingle_words).row, range(len(batch))
            )
            yield from zip(
                *(batch[name].to_pylist() for name in ("block", "visits", "doc_id")),
                shingles,
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, block in groupby(iter_documents(), itemgetter(0)):
            sides = (side for _, side in groupby(block, itemgetter(1)))
            index = _BlockIndex(
                [row[2:] for row in next(sides)], threshold, among_residents
            )
            for *_, probe_id, shingles in next(sides, ()):
                if (cluster_id := index.meet(shingles)) is not None:
                    yield probe_id, cluster_id
            yield from index.links()

    edges = iter_edges()
    while chunk := list(islice(edges, LINKS_PER_BATCH)):
        yield pa.record_batch(dict(zip(("doc_id", "partner"), zip(*chunk))))


class _BlockIndex:
    """Shingle index that computes a probe's exact Jaccard similarity to every document of a block in one pass."""

    def __init__(
        self, documents: list[tuple[int, np.ndarray]], threshold: float, self_join: bool
    ) -> None:
        self._ids, doc_shingles = zip(*documents)
        self._threshold, self._groups = threshold - ROUNDING_TOLERANCE, np.array(
            self._ids
        )
        self._vocabulary, self._entries = np.unique(
            np.concatenate(doc_shingles), return_inverse=True
        )
        self._weights = np.array([len(shingles) for shingles in doc_shingles])
        self._starts = np.cumsum(self._weights) - self._weights
        if self_join:
            for shingles in doc_shingles[1:]:
                self.meet(shingles)

    def meet(self, shingles: np.ndarray) -> int | None:
        """Merge the clusters of all documents matching ``shingles``; return their smallest id, or None if no match."""
        positions = np.searchsorted(self._vocabulary, shingles).clip(
            max=len(self._vocabulary) - 1
        )
        in_probe = np.zeros(len(self._vocabulary), np.int32)
        in_probe[positions[self._vocabulary[positions] == shingles]] = 1
        overlap = np.add.reduceat(in_probe[self._entries], self._starts, dtype=np.int32)
        matches = np.unique(
            self._groups[
                overlap >= self._threshold * (self._weights + len(shingles) - overlap)
            ]
        )
        if len(matches) > 1:
            self._groups[np.isin(self._groups, matches)] = matches[0]
        return int(matches[0]) if len(matches) else None

    def links(self) -> list[tuple[int, int]]:
        return [
            (doc_id, root_id)
            for doc_id, root_id in zip(self._ids, self._groups.tolist())
            if doc_id != root_id
        ]
