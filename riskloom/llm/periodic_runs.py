"""Detect and collapse periodic runs (consecutively repeated word sequences) in documents.

A *run* is a maximal span of words with smallest period q that is at least two periods long. Under one of the two
lexicographic orders, each run has a period that is the longest Lyndon word at its position (Bannai et al., 2017),
which gives two candidates per word. Each is extended rightwards using the document's suffix tree and leftwards using
that of the reversed document, so all runs of all periods are found without further word comparisons.

Documents are processed independently, with no shuffle. A task holds one document's trees, about 700 bytes per word.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.arrays import counts_to_offsets, to_lists
from riskloom.llm.columns import select_id_and_text
from riskloom.llm.suffix_tree import LongestCommonExtensions, SuffixTree
from riskloom.llm.words import limit_arrow_batch_size, split_batches, split_words

DEFAULT_MIN_WORDS = 12
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_NO_RUNS = np.zeros((3, 0), np.int64)


def find_periodic_runs(
    docs: DataFrame, min_words: int = DEFAULT_MIN_WORDS
) -> DataFrame:
    """Return each input row's ``runs`` of at least ``min_words``, measured in words and sorted by start, then period.

    Words are split on ASCII whitespace. ``collapsed`` drops every word that falls in a run after its first period and
    joins the rest with single spaces. A null or empty text has no words, no runs and an empty ``collapsed``. Texts are
    never truncated, and null or duplicate ids are passed through. Other columns are ignored regardless of name, and
    empty input produces an empty result.
    """
    if min_words < 2:
        raise ValueError(f"A run has at least two words, not {min_words}")
    limit_arrow_batch_size(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        partial(_find_runs_in_batches, min_words=min_words), _RESULT_SCHEMA
    )


def find_sequence_runs(symbols: list[int], min_length: int) -> np.ndarray:
    """Return the starts, lengths and periods of all runs in a sequence as the three rows of a matrix."""
    tree = SuffixTree(symbols)
    # A run shifted by its period matches itself over at least half its length, so the tree must have a node that deep.
    if 2 * tree.longest_repeat < min_length:
        return _NO_RUNS
    forward_lce = LongestCommonExtensions(tree)
    size = len(symbols)
    del tree
    backward_lce = LongestCommonExtensions(SuffixTree(symbols[::-1]))

    # The longest Lyndon word at a position ends where the next smaller suffix starts.
    ends = np.array(
        _next_smaller(forward_lce.ranks[:-1].tolist())
        + _next_smaller((-forward_lce.ranks[:-1]).tolist())
    )
    roots = np.flatnonzero(ends < size) % size
    ends = ends[ends < size]
    periods = ends - roots
    left = backward_lce.between(size - roots, size - ends)
    right = forward_lce.between(roots, ends)
    lengths = left + periods + right
    # Every period of a run contains a candidate; keep only the first to avoid duplicates.
    is_run = (lengths >= np.maximum(min_length, 2 * periods)) & (left < periods)
    runs = np.array([roots - left, lengths, periods])[:, is_run]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _next_smaller(values: list[int]) -> list[int]:
    """Return the index of the next smaller value for each position, or ``len(values)`` if there is none."""
    size = len(values)
    next_indices = [size] * size
    for position in range(size - 2, -1, -1):
        value, candidate = values[position], position + 1
        while candidate < size and values[candidate] > value:
            candidate = next_indices[candidate]
        next_indices[position] = candidate
    return next_indices


def _find_runs_in_batches(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = split_words(
            batch["text"].cast(pa.string()), pc.ascii_split_whitespace
        )
        symbols, bounds = (
            words.dictionary_encode().indices.to_numpy().tolist(),
            offsets.tolist(),
        )
        runs_per_doc = [
            find_sequence_runs(symbols[start:end], min_words)
            for start, end in zip(bounds, bounds[1:])
        ]
        counts = np.array([doc_runs.shape[1] for doc_runs in runs_per_doc])
        starts, lengths, periods = np.hstack(runs_per_doc)

        batch_starts, size = starts + np.repeat(offsets[:-1], counts), len(words) + 1
        drop_starts, drop_ends = (
            np.bincount(batch_starts + shift, minlength=size)
            for shift in (periods, lengths)
        )
        keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        runs = pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": to_lists(runs, counts_to_offsets(counts)),
                "collapsed": pc.binary_join(
                    to_lists(
                        words.filter(keep_mask), counts_to_offsets(keep_mask)[offsets]
                    ),
                    " ",
                ),
            }
        )
