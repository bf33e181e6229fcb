"""Tests for suffix trees and periodic runs, checked against reference implementations. All texts are synthetic."""

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.periodic_runs import find_periodic_runs, find_sequence_runs
from riskloom.llm.suffix_tree import LongestCommonExtensions, SuffixTree
from tests.helpers import assert_same_rows, collect_records
from tests.llm.corpus import generate_text, table, with_conflicting_columns

sequences = st.integers(0, 3).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=60)
)


def reference_periodic_runs(items, min_length):
    """Return every maximal periodic run as (start, length, smallest period)."""
    codes = np.unique(np.array(items, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(items) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_collapse_runs(words, runs):
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


@given(sequences.filter(len))
@settings(deadline=None, max_examples=200)
def test_ranks_and_extensions_match_sorted_suffixes(symbols):
    extensions = LongestCommonExtensions(SuffixTree(symbols))
    starts = range(len(symbols) + 1)
    assert np.argsort(extensions.ranks).tolist() == sorted(
        starts, key=lambda start: symbols[start:]
    )
    left, right = np.triu_indices(len(starts), 1)
    prefix_lengths = [
        len(os.path.commonprefix([symbols[i:], symbols[j:]]))
        for i, j in zip(left, right)
    ]
    assert (
        extensions.between(left, right).tolist()
        == extensions.between(right, left).tolist()
        == prefix_lengths
    )
    assert SuffixTree(symbols).longest_repeat == max(prefix_lengths)


@given(sequences, st.integers(2, 13))
@settings(deadline=None, max_examples=500)
def test_all_runs_are_found_once(symbols, min_length):
    assert list(
        map(tuple, find_sequence_runs(symbols, min_length).T.tolist())
    ) == reference_periodic_runs(symbols, min_length)


def test_finds_nested_runs_in_fibonacci_word():
    previous, current = [0], [0, 1]
    while len(current) < 2000:
        previous, current = current, current + previous
    runs = list(map(tuple, find_sequence_runs(current, 12).T.tolist()))
    assert len(runs) > 300 and runs == reference_periodic_runs(current, 12)


def test_finds_and_collapses_runs_in_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "ha " * 11),
        (5, "ha " * 12),
        (5, "ha " * 12),
        (None, "intro " + "a\tb\x0bc\n" * 5 + "a outro"),
        (6, "no break " * 12 + "Ha ha " * 6 + "ha " * 12),
        (
            7,
            f"{generate_text(1, 30)} {generate_text(2, 40)} {generate_text(2, 40)} {generate_text(3, 5)}",
        ),
        (8, f"{generate_text(4, 20)} and {generate_text(4, 20)}"),
    ]
    expected = []
    for doc_id, text in rows:
        runs = reference_periodic_runs(words := split_words(text), 12)
        run_records = [dict(zip(("start", "length", "period"), run)) for run in runs]
        collapsed = reference_collapse_runs(words, runs)
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "runs": run_records,
                "collapsed": collapsed,
            }
        )
    assert [len(row["runs"]) for row in expected] == [0, 0, 0, 0, 1, 1, 1, 3, 1, 0]
    assert_same_rows(
        collect_records(
            find_periodic_runs(with_conflicting_columns(table(spark, rows)))
        ),
        expected,
    )


def test_long_text_is_scanned_without_truncation(spark):
    prefix = generate_text(5, 100_000)
    unit = generate_text(6, 30_000)
    (row,) = collect_records(
        find_periodic_runs(
            table(spark, [(1, f"{prefix} {unit} {unit} " + "x " * 100_000)])
        )
    )
    assert [tuple(run.values()) for run in row["runs"]] == [
        (100_000, 60_000, 30_000),
        (160_000, 100_000, 1),
    ]
    assert row["collapsed"] == f"{prefix} {unit} x"


def test_handles_empty_table_and_rejects_invalid_min_words(spark):
    assert collect_records(find_periodic_runs(table(spark, []))) == []
    with pytest.raises(ValueError, match="at least two words"):
        find_periodic_runs(table(spark, []), min_words=1)
