"""Executor-side functions for the embedding search, operating on bounded Arrow batches and tiles."""

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    rebatch,
    matrix_from_binary,
    matrix_to_binary,
    matrix_to_lists,
    concat_ranges,
    to_lists,
)
from riskloom.llm.components import union_in_place
from riskloom.llm.product_quantizer import ProductQuantizer

BUNDLING_ROWS = 2_048
PAIRS_PER_BATCH = 2**19
ROUTES_PER_BATCH = 2**14
# Rounding tolerances for single-precision cosine estimates and for angles.
ESTIMATE_MARGIN = 1e-4
ANGLE_MARGIN = 1e-6


class UnitVectors:
    """L2-normalised vectors in double precision. Input vectors must be finite and non-zero.

    ``heads`` holds the first ``width`` components, zero-padded. Any remaining components are stored in ``tails``,
    keyed by row, so a few long vectors do not widen the whole matrix.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, width: int) -> None:
        lengths = pc.list_value_length(column).to_numpy()
        starts, values = np.cumsum(lengths) - lengths, pc.list_flatten(
            column
        ).to_numpy().astype(np.float64)
        values /= np.maximum.reduceat(np.abs(values), starts).repeat(lengths)
        values /= np.sqrt(np.add.reduceat(np.square(values), starts)).repeat(lengths)
        head_lengths = np.minimum(lengths, width)
        self.has_tail = lengths > width
        self.heads = np.zeros((len(lengths), width))
        self.heads[np.arange(width) < head_lengths[:, None]] = (
            values[concat_ranges(starts, head_lengths)]
            if self.has_tail.any()
            else values
        )
        self.tails = {
            row: values[starts[row] :][width : lengths[row]]
            for row in np.flatnonzero(self.has_tail)
        }

    def __len__(self) -> int:
        return len(self.heads)

    def cosines(
        self, rows: np.ndarray, other: "UnitVectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the exact cosine similarity matrix between the selected rows of ``self`` and ``other``."""
        cosines = self.heads[rows] @ other.heads[other_rows].T
        for row, column in product(
            np.flatnonzero(self.has_tail[rows]),
            np.flatnonzero(other.has_tail[other_rows]),
        ):
            tail = self.tails[rows[row]]
            other_tail = other.tails[other_rows[column]]
            cosines[row, column] += tail[: len(other_tail)] @ other_tail[: len(tail)]
        return cosines


def index_bundles(
    batches: Iterable[pa.RecordBatch], quantizer: ProductQuantizer, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Group near-duplicates in each batch into bundles, and compute each leader's probe lists and PQ codes."""
    for batch in rebatch(batches, BUNDLING_ROWS):
        batch = batch.sort_by("vec_id").combine_chunks().to_batches()[0]
        normalized = UnitVectors(batch["vector"], quantizer.centres.shape[1])
        vectors = normalized.heads
        probes = quantizer.nearest_lists(normalized.heads)
        # Vectors longer than the index dimension get a unique group id, so they form singleton bundles.
        group_ids = np.where(
            normalized.has_tail, -1 - np.arange(len(normalized)), probes[:, 0]
        )
        leader_by_row = _assign_leaders(
            vectors, group_ids, math.cos(math.acos(threshold) / 4)
        )
        order = np.argsort(leader_by_row, kind="stable")
        leaders, starts, weights = np.unique(
            leader_by_row[order], return_index=True, return_counts=True
        )
        angles = np.arccos((vectors * vectors[leader_by_row]).sum(axis=1).clip(max=1))
        codes, errors = quantizer.encode(vectors[leaders], probes[leaders, 0])
        errors[normalized.has_tail[leaders]] += [
            np.linalg.norm(tail) for tail in normalized.tails.values()
        ]
        offsets = np.append(starts, len(order))
        yield pa.record_batch(
            {
                "bundle": batch["vec_id"].take(leaders),
                "vector": batch["vector"].take(leaders),
                "weight": weights,
                "radius": np.where(
                    weights > 1,
                    np.maximum.reduceat(angles[order], starts) + ANGLE_MARGIN,
                    0.0,
                ),
                "home": probes[leaders, 0],
                "probes": matrix_to_lists(probes[leaders]),
                "codes": matrix_to_binary(codes),
                "error": errors,
                "member_ids": to_lists(batch["vec_id"].take(order), offsets),
                "member_vectors": to_lists(batch["vector"].take(order), offsets),
            }
        )


def _assign_leaders(
    vectors: np.ndarray, group_ids: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Assign each row to the first leader in its group with similarity >= ``min_cosine``, or make it a new leader."""
    leader_by_row = np.arange(len(vectors))
    for group_id in np.unique(group_ids):
        unassigned = np.flatnonzero(group_ids == group_id)
        while len(unassigned) > 1:
            leader, unassigned = unassigned[0], unassigned[1:]
            is_close = vectors[unassigned] @ vectors[leader] >= min_cosine
            leader_by_row[unassigned[is_close]] = leader
            unassigned = unassigned[~is_close]
    return leader_by_row


def route_queries(
    batches: Iterable[pa.RecordBatch], starts: np.ndarray, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each row once per probed ``shard``, restricting ``probes`` to the lists in that shard.

    ``starts`` holds the offsets of the concatenated inverted lists. Empty lists are skipped.
    """
    first_shard = starts[:-1] // shard_rows
    spans = np.where(
        np.diff(starts) > 0, (starts[1:] - 1) // shard_rows - first_shard + 1, 0
    )
    for batch in filter(len, batches):
        probes = batch["probes"].flatten().to_numpy().reshape(len(batch), -1)
        route_counts = spans[probes].sum(axis=1)
        for rows in np.split(
            np.arange(len(batch)),
            np.flatnonzero(np.diff(np.cumsum(route_counts) // ROUTES_PER_BATCH)) + 1,
        ):
            list_ids = probes[rows].ravel()
            query_rows = np.repeat(rows, route_counts[rows])
            shards = concat_ranges(first_shard[list_ids], spans[list_ids])
            order = np.lexsort((shards, query_rows))
            shards = shards[order]
            list_ids = np.repeat(list_ids, spans[list_ids])[order]
            group_starts = np.flatnonzero(
                np.diff(query_rows, prepend=-1) | np.diff(shards, prepend=-1)
            )
            routed = (
                batch.drop_columns("probes")
                .take(query_rows[group_starts])
                .append_column("shard", pa.array(shards[group_starts]))
            )
            yield routed.append_column(
                "probes", to_lists(list_ids, np.append(group_starts, len(list_ids)))
            )


def search_tile(
    tile: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    """Match a tile's queries against its indexed bundles.

    Returns one row per linked bundle, with a ``partner`` in the same component and the number of linked vectors in
    ``links``. Also returns a row with null ``links`` for each bundle pair that needs a member-level comparison.
    """
    ids, weights, radii = (
        tile[name].to_numpy() for name in ("bundle", "weight", "radius")
    )
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    ambiguous_pairs = [np.zeros((2, 0), np.int64)]
    max_angle = math.acos(threshold)
    for queries, candidates, cosines in _reranked_candidates(
        tile, quantizer, max_angle
    ):
        radius_sums = radii[queries] + radii[candidates]
        angles = np.arccos(cosines.clip(-1, 1))
        is_match = np.where(
            radius_sums > 0, angles + radius_sums <= max_angle, cosines >= threshold
        )
        is_ambiguous = (
            ~is_match & (radius_sums > 0) & (angles - radius_sums <= max_angle)
        )
        ambiguous_pairs.append(
            np.stack([queries[is_ambiguous], candidates[is_ambiguous]])
        )
        queries = queries[is_match]
        candidates = candidates[is_match]
        np.add.at(link_counts, queries, weights[candidates])
        np.add.at(link_counts, candidates, weights[queries])
        union_in_place(roots, queries, candidates)
    linked = np.flatnonzero(link_counts)
    left, right = np.concatenate(
        [np.stack([linked, roots[linked]]), *ambiguous_pairs], axis=1
    )
    counts = pa.array(link_counts[left], mask=np.arange(len(left)) >= len(linked))
    return pa.table({"bundle": ids[left], "partner": ids[right], "links": counts})


def _reranked_candidates(
    tile: pa.Table, quantizer: ProductQuantizer, max_angle: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, candidate indices and exact cosines for pairs that the PQ estimates cannot prune."""
    ids, home_lists, radii, errors = (
        tile[name].to_numpy() for name in ("bundle", "home", "radius", "error")
    )
    normalized = UnitVectors(tile["vector"], quantizer.centres.shape[1])
    is_indexed = pc.is_valid(tile["codes"]).to_numpy()
    indexed_rows = np.flatnonzero(is_indexed)
    codes = matrix_from_binary(tile["codes"].drop_null(), "u1")
    list_ids = pc.list_flatten(tile["probes"]).to_numpy()
    probe_rows = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["probes"]).to_numpy()
    )
    is_query = ~is_indexed[probe_rows]
    indexed_probes = list_ids[~is_query].reshape(len(indexed_rows), quantizer.probes)
    order = np.argsort(list_ids[is_query], kind="stable")
    probed_lists = list_ids[is_query][order]
    query_rows = probe_rows[is_query][order]
    for list_id in np.unique(home_lists[indexed_rows]):
        in_list = home_lists[indexed_rows] == list_id
        members = indexed_rows[in_list]
        member_codes = codes[in_list]
        member_probes = indexed_probes[in_list]
        list_queries = query_rows[
            slice(*np.searchsorted(probed_lists, [list_id, list_id + 1]))
        ]
        batch_size = max(PAIRS_PER_BATCH // len(members), 1)
        for start in range(0, len(list_queries), batch_size):
            query_batch = list_queries[start : start + batch_size]
            # Pruning is lossless: an estimate is off by at most the indexed vector's quantisation error.
            angle_bounds = np.minimum(
                max_angle + radii[members] + radii[query_batch].max(), math.pi
            )
            cutoffs = (np.cos(angle_bounds) - errors[members] - ESTIMATE_MARGIN).astype(
                np.float32
            )
            rows, columns = np.nonzero(
                quantizer.estimate(normalized.heads[query_batch], list_id, member_codes)
                >= cutoffs[:, None]
            )
            candidates, queries = members[rows], query_batch[columns]
            # If both bundles probe each other's list, emit the pair only from the smaller id to avoid duplicates.
            should_emit = (ids[queries] < ids[candidates]) | ~(
                member_probes[rows] == home_lists[queries, None]
            ).any(axis=1)
            candidates, queries = candidates[should_emit], queries[should_emit]
            if len(candidates):
                (left, row), (right, column) = (
                    np.unique(side, return_inverse=True)
                    for side in (queries, candidates)
                )
                yield queries, candidates, normalized.cosines(left, normalized, right)[
                    row, column
                ]


def compare_members(
    batches: Iterable[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each bundle pair, count every member's links to the other bundle, omitting members with none."""
    for batch in batches:
        results = []
        for row in range(len(batch)):
            left, right = (
                UnitVectors(batch[name][row].values, width)
                for name in ("vectors", "partner_vectors")
            )
            is_match = (
                left.cosines(np.arange(len(left)), right, np.arange(len(right)))
                >= threshold
            )
            counts = np.concatenate([is_match.sum(axis=1), is_match.sum(axis=0)])
            ids = np.concatenate(
                [batch[name][row].values.to_numpy() for name in ("ids", "partner_ids")]
            )
            pair = [
                np.full(len(ids), batch[name][row].as_py())
                for name in ("bundle", "partner")
            ]
            results.append(np.stack([*pair, ids, counts])[:, counts > 0])
        if results:
            yield pa.record_batch(
                dict(
                    zip(
                        ("bundle", "partner", "vec_id", "links"),
                        np.concatenate(results, axis=1),
                    )
                )
            )
