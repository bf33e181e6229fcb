"""Tests for exact deduplication and Golomb coding."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import golomb, queries
from riskloom.llm.exact_dedup import (
    _compute_digests,
    _find_candidate_row_keys,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from riskloom.llm.row_bitmaps import ensure_file_backed
from riskloom.statements import load_statement
from tests.helpers import assert_same_rows, collect_records, query_records
from tests.llm.corpus import (
    assert_columns_untouched,
    generate_text,
    table,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *[
        (1, "a b"),
        (2, "a\t\x0b\r\nb"),
        (3, "ab"),
        (4, "A b"),
        (5, "a\u00a0b"),
        (6, "😀 é"),
        (7, "😀é "),
    ],
    *[
        (10, None),
        (11, ""),
        (12, " \n"),
        (20, "twice"),
        (20, "twice"),
        (21, "one id"),
        (21, "two texts"),
    ],
    *[
        (None, "no id"),
        (30, "no id"),
        (None, "alone"),
        (40, LONG_TEXT),
        (41, LONG_TEXT + " "),
        (42, LONG_TEXT + "."),
    ],
    *((100 + n, "a very common text") for n in range(300)),
    *((1000 + n, generate_text(n, 5)) for n in range(500)),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    for members in groups.values():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
    return groups


@given(st.lists(st.integers(0, 2**62)).map(sorted))
def test_golomb_code_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(50_000 << 10, size=50_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7


@pytest.mark.parametrize("precision", [0, 10])
def test_report_matches_grouping_by_text_despite_fingerprint_collisions(
    spark, as_if_large, precision
):
    expected = Counter(
        (
            row[0],
            members[0][0],
            len(members),
            row == members[0],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in group_duplicates(ROWS).items()
        for row in members
    )
    result = find_exact_duplicates(
        with_conflicting_columns(table(spark, ROWS)), precision
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_duplicate_candidates_include_few_false_positives(spark):
    duplicates = {
        row
        for members in group_duplicates(ROWS).values()
        if len(members) > 1
        for row in members
    }
    assert (
        0
        <= _find_candidate_row_keys(
            _compute_digests(ensure_file_backed(table(spark, ROWS))), 10
        ).count()
        - len(duplicates)
        <= 6
    )


def test_keeps_exactly_one_row_per_text(spark, either_path):
    docs = with_conflicting_columns(table(spark, ROWS))
    result = drop_exact_duplicates(docs)
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        rows[0] for rows in group_duplicates(ROWS).values()
    )
    assert_columns_untouched(result, docs, rows)


def test_empty_table_returns_empty_report(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    expected = query_records(
        data_dir, load_statement("riskloom.llm", "exact_duplicates")
    )
    assert_same_rows(
        collect_records(queries.exact_duplicates(spark, data_dir)), expected
    )
