"""Test shard assignment against a sequential longest-processing-time (LPT) schedule."""

import heapq
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.llm import queries
from riskloom.llm.sharding import (
    assign_shards,
    assign_to_least_loaded,
    shard_manifest,
    write_shards,
)
from tests.helpers import query_records
from tests.llm.corpus import generate_text, table, with_conflicting_columns


def reference_shard_loads(sizes, shards):
    loads = [0] * shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_valid_shard_assignment(manifest, documents, shards):
    """Check the manifest's rows, grouping, slots and shard loads, identifying texts by checksum."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in manifest) == expected
    )
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    loads = [0] * shards
    for row in manifest:
        group_sizes[row.text_crc32] += row.size
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(group_sizes)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert loads == reference_shard_loads(group_sizes.values(), shards)


@given(
    st.lists(st.integers(0, 400), min_size=1, max_size=9),
    st.integers(0, 40),
    st.integers(1, 300),
)
def test_bulk_assignment_matches_sequential_assignment(loads, size, count):
    bulk_heap, sequential_heap, expected_counts = (
        *(sorted((load, shard) for shard, load in enumerate(loads)) for _ in range(2)),
        Counter(),
    )
    for _ in range(count):
        load, shard = sequential_heap[0]
        heapq.heapreplace(sequential_heap, (load + size, shard))
        expected_counts[shard] += 1
    assert assign_to_least_loaded(bulk_heap, size, count) == expected_counts and sorted(
        bulk_heap
    ) == sorted(sequential_heap)


def test_bulk_assignment_scales_to_a_trillion_groups():
    assert assign_to_least_loaded([(0, 0), (0, 1), (10**15, 2)], 3, 10**12) == {
        0: 5 * 10**11,
        1: 5 * 10**11,
    }


def test_edge_case_rows_are_written_to_assigned_shards(spark, as_if_large, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é😀"),
        (3, "é😀"),
        (None, "no id"),
        (4, generate_text(0, 50_000)),
    ]
    rows += [(100 + n, "a very common text") for n in range(300)] + [
        (1000 + n, generate_text(n, n % 9)) for n in range(400)
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    manifest = write_shards(docs_df, str(tmp_path / "shards"), 5).collect()
    assert_valid_shard_assignment(manifest, rows, 5)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*docs_df.columns, "shard_"]
    assert Counter((row.doc_id, row.shard_) for row in written_df.collect()) == Counter(
        (row.doc_id, row.shard) for row in manifest
    )


def test_null_keys_share_a_shard_and_invalid_sizes_count_as_zero(spark):
    df = table(
        spark,
        [(None, 4), (None, 4), ("a", None), ("a", 5), ("b", -3), ("b", 2)],
        "team string, cost int",
    )
    assigned_df = assign_shards(df, 2, col("cost"), col("team"))
    assert {(row.row.team, row.shard) for row in assigned_df.collect()} == {
        (None, 0),
        ("a", 1),
        ("b", 1),
    }


def test_manifest_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_manifest(table(spark, []), 4).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        shard_manifest(table(spark, []), 0)


def test_balanced_shards_query_matches_reference(spark, data_dir):
    manifest = queries.balanced_shards(spark, data_dir).collect()
    assert_valid_shard_assignment(
        manifest,
        [
            (row["doc_id"], row["text"])
            for row in query_records(data_dir, "FROM documents")
        ],
        8,
    )
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}
