"""Tests for the skew joins, connected components, sampling and array helpers shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from riskloom.llm.arrays import (
    rebatch,
    from_binary,
    counts_to_offsets,
    to_binary,
    rebatch_by_key,
)
from riskloom.llm.components import union_in_place, find_connected_components
from riskloom.llm.joins import join_skewed_with_counts, join_skewed
from riskloom.llm.sampling import bounded_sample
from riskloom.llm.words import ngram_hashes, slices_by_size, split_words
from riskloom.sources.scratch import Workspace
from tests.llm.corpus import smallest_connected, table


def test_skew_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, as_if_large
):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 500, 7)) AS key"
    )
    names_df = spark.range(400).selectExpr("id AS key", "string(id) AS name")
    joined = (
        join_skewed(df, names_df, "key", "id", "left")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined["id"]) == list(range(6000))
    assert (joined["name"].notna() == (joined["key"] < 400)).all()
    assert joined[joined["key"] == 0]["task"].nunique() >= 4


def test_skew_join_with_counts_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id % 500) AS key")
    joined = join_skewed_with_counts(
        df, df.groupBy("key").count(), "key", "id", col("count")
    )
    joined = joined.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(joined["id"]) == list(range(6000))
    assert (joined["count"] == joined.groupby("key")["id"].transform("size")).all()
    assert joined[joined["key"] == 0]["task"].nunique() >= 4


def test_connected_components_of_long_chains_stars_and_random_edges(spark, as_if_large):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 140), 40)
    edges = (
        [(n, n + 1) for n in range(-5, 30)]
        + list(zip(shuffled, shuffled[1:]))
        + [(50, 50), (1, 0), (1, 0)]
    )
    edges += [(999, n) for n in range(600, 900)] + [
        tuple(rng.sample(range(200, 400), 2)) for _ in range(90)
    ]
    with Workspace(spark, "components") as workspace:
        actual = find_connected_components(
            table(spark, edges, "a long, b long"), workspace
        ).collect()
    expected = smallest_connected({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_in_place_matches_reference_union_find(edges):
    roots = np.arange(20)
    union_in_place(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == smallest_connected(range(20), edges)


def test_bounded_sample_has_expected_size_and_ignores_partitioning(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, "id", 100, 7).collect()
    assert (
        len(sample) == 100
        and sample == bounded_sample(df.repartition(5), "id", 100, 7).collect()
    )
    assert bounded_sample(df.limit(9), "id", 100, 7).count() == 9


@given(st.lists(st.text("ab é\n\t\u2003"), max_size=8), st.integers(1, 4))
def test_hashes_match_iff_ngrams_are_equal(texts, width):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [text.split() for text in texts]
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == expected_words
    tokens = np.array([hash(word) for word in words.to_pylist()], np.int64).view(
        np.uint64
    )
    hashes = ngram_hashes(tokens, offsets, width)[0].tolist()
    ngrams = [
        tuple(row[i : i + width])
        for row in expected_words
        for i in range(max(len(row) - width + 1, 1))
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_split_words_ignores_trailing_buffer_bytes():
    # The last byte simulates leftover buffer memory that is not valid UTF-8.
    texts = pa.StringArray.from_buffers(
        1, pa.py_buffer(np.array([0, 4], np.int32)), pa.py_buffer(b"a b \xff")
    )
    assert split_words(texts)[0].to_pylist() == ["a", "b"]


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 7))
def test_rebatching_preserves_all_rows(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    assert [
        key for batch in rebatch(batches, 4) for key in batch["key"].to_pylist()
    ] == keys
    groups = [
        batch["key"][rows].to_pylist()
        for batch, slices in rebatch_by_key(batches, "key")
        for rows in slices
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_ragged_arrays_round_trip_through_binary_and_slices_cover_all_rows():
    values = np.arange(6, dtype="<u4")
    offsets = counts_to_offsets(np.array([2, 0, 4]))
    restored = from_binary(to_binary(values, offsets), "<u4")
    assert np.array_equal(restored[0], values) and np.array_equal(restored[1], offsets)
    texts = pa.array(["x" * 9000, "", "", "y" * 3000, "z"])
    assert [
        text for rows in slices_by_size(texts, 4096) for text in texts[rows].to_pylist()
    ] == texts.to_pylist()
    assert not list(slices_by_size(texts[:0]))
