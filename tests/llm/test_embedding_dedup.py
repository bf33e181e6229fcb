"""Tests for the product quantiser and embedding deduplication, checked against brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.embedding_dedup import VectorSearch, find_embedding_duplicates
from riskloom.llm.embedding_dedup_tasks import route_queries
from riskloom.llm.product_quantizer import ProductQuantizer
from riskloom.llm.sampling import bounded_sample
from tests.helpers import query_records
from tests.llm.corpus import smallest_connected, table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def brute_force_duplicates(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    roots = smallest_connected(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return adjacency.sum(axis=1), np.array(list(roots.values()))


def run_embedding_dedup(spark, vectors, config=VectorSearch()):
    result = find_embedding_duplicates(
        table(spark, enumerate(vectors.tolist()), SCHEMA), config
    )
    return result.toPandas().sort_values("vec_id")


@given(
    sizes=st.lists(st.integers(0, 9), min_size=6, max_size=6),
    probes=st.lists(st.lists(st.integers(0, 5), min_size=3, max_size=3, unique=True)),
    shard_rows=st.integers(1, 12),
)
@settings(deadline=None)
def test_routes_query_once_per_probed_shard_with_only_that_shards_lists(
    sizes, probes, shard_rows
):
    row_list_ids = np.repeat(np.arange(6), sizes)
    shards = [
        row_list_ids[start : start + shard_rows]
        for start in range(0, len(row_list_ids), shard_rows)
    ]
    expected = [
        {"bundle": bundle, "shard": shard, "probes": shard_probes}
        for bundle, query_probes in enumerate(probes)
        for shard, list_ids in enumerate(shards)
        if (
            shard_probes := [list_id for list_id in query_probes if list_id in list_ids]
        )
    ]
    batch = pa.record_batch(
        {
            "bundle": np.arange(len(probes)),
            "probes": pa.array(probes, pa.list_(pa.int32())),
        }
    )
    routed = route_queries([batch], np.cumsum([0, *sizes]), shard_rows)
    assert [
        row for routed_batch in routed for row in routed_batch.to_pylist()
    ] == expected


def test_cosine_estimate_error_is_bounded_by_quantization_error():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(3000, 32)))
    quantizer = ProductQuantizer.fit(vectors, 50, 0.9, 0.99, seed=1)
    list_ids = quantizer.nearest_lists(vectors)[:, 0]
    codes, errors = quantizer.encode(vectors, list_ids)
    estimates = quantizer.estimate(vectors[:100], 3, codes[list_ids == 3])
    assert (
        abs(estimates - vectors[list_ids == 3] @ vectors[:100].T)
        <= errors[list_ids == 3, None] + 1e-5
    ).all()
    assert (
        codes.shape == (3000, 8) and errors.mean() < 0.35 and 1 < quantizer.probes < 15
    )


def test_recalls_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [originals, 5 * rotate_vectors(originals, rng.uniform(0.89, 0.92, 2000), rng)]
    )
    result, (link_counts, _) = run_embedding_dedup(
        spark, vectors
    ), brute_force_duplicates(vectors)
    assert (result["n_links"] <= link_counts).all() and result[
        "n_links"
    ].sum() >= 0.97 * link_counts.sum() > 2000


@pytest.mark.parametrize("width", [64, 384])
def test_recalls_out_of_sample_pairs_with_eight_sample_rows_per_list(spark, width):
    rng = np.random.default_rng(3)
    config = VectorSearch(sample_rows=600)
    originals = normalize_vectors(rng.normal(size=(3000, width)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, np.full(3000, 0.9001), rng)]
    )
    result, (link_counts, _) = run_embedding_dedup(
        spark, vectors, config
    ), brute_force_duplicates(vectors)
    sample = bounded_sample(
        spark.range(6000).toDF("vec_id"), "vec_id", config.sample_rows, config.seed
    )
    unsampled_ids = np.setdiff1d(
        np.arange(3000), [row.vec_id % 3000 for row in sample.collect()]
    )
    assert (result["n_links"] <= link_counts).all()
    assert (
        result["n_links"].iloc[unsampled_ids].sum()
        >= 0.98 * link_counts[unsampled_ids].sum()
        > 2000
    )


def test_dense_clusters_and_border_points_match_brute_force_with_small_tiles(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    centre = np.tile(normalize_vectors(rng.normal(size=18)), (900, 1))
    cosines = np.concatenate(
        [np.ones(200), rng.uniform(0.997, 1, 400), rng.uniform(0.85, 0.99, 300)]
    )
    chain = [normalize_vectors(rng.normal(size=(1, 18)))]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], np.array([0.93]), rng))
    vectors = rng.permutation(
        np.vstack(
            [rotate_vectors(centre, cosines, rng), *chain, rng.normal(size=(600, 18))]
        )
    )
    result, (link_counts, roots) = run_embedding_dedup(
        spark, vectors, VectorSearch(recall=1, shard_values=1500)
    ), brute_force_duplicates(vectors)
    assert np.array_equal(result["n_links"], link_counts) and np.array_equal(
        result["component_id"], roots
    )
    assert np.array_equal(result["kept"], roots == np.arange(len(vectors)))


def test_handles_invalid_and_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [1.0, -inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [0.0, -1.0]),
        (20, [0.0, -1.0]),
        (21, [-1.0, 0.0]),
    ]
    rows += [
        (10, [1e300, 1e299]),
        (11, [1e-300, 0.0]),
        (12, [2.0]),
        (13, [1.0, 0.0, 0.1]),
    ]
    result = find_embedding_duplicates(
        with_conflicting_columns(table(spark, rows, SCHEMA))
    ).collect()
    expected = [
        (n, 3, 10, n == 10) if n in range(10, 14) else (n, 0, n, True) for n, _ in rows
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_handles_tables_without_valid_vectors_and_rejects_invalid_threshold(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).count() == 0
    assert find_embedding_duplicates(table(spark, [(4, None)], SCHEMA)).collect() == [
        (4, 0, 4, True)
    ]
    with pytest.raises(ValueError, match="threshold"):
        VectorSearch(threshold=1.5)


def test_query_matches_brute_force(spark, small_dir):
    rows = query_records(small_dir, "FROM embeddings ORDER BY vec_id")
    link_counts, roots = brute_force_duplicates(
        np.array([row["embedding"] for row in rows])
    )
    expected = [
        (row["vec_id"], count, rows[root]["vec_id"])
        for row, count, root in zip(rows, link_counts, roots)
    ]
    assert (
        sorted(
            row[:3] for row in queries.embedding_duplicates(spark, small_dir).collect()
        )
        == expected
    )


def test_full_recall_finds_every_pair_at_threshold(spark):
    originals, orthogonal = np.random.default_rng(9).normal(size=(2, 3_000, 64))
    originals /= np.linalg.norm(originals, axis=1, keepdims=True)
    orthogonal -= originals * (originals * orthogonal).sum(axis=1, keepdims=True)
    rotated = 0.9001 * originals + np.sqrt(
        1 - 0.9001**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = table(
        spark,
        list(enumerate(np.vstack([originals, rotated]).tolist())),
        "vec_id long, embedding array<double>",
    )
    result = find_embedding_duplicates(vectors, VectorSearch(recall=1))
    assert result.where("n_links = 1 AND component_id = vec_id % 3000").count() == 6_000


def test_oversized_vectors_are_compared_in_full_without_padding_other_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    widths = []
    original_fit = ProductQuantizer.fit
    regular, (tail, other_tail) = normalize_vectors(
        rng.normal(size=(800, 32))
    ), normalize_vectors(rng.normal(size=(2, 100_000)))
    # Cases: similar to a short vector; a pair sharing head and tail; the same head with another tail; a zero head.
    parts = [
        (regular[0], 0.1 * tail),
        (regular[1], tail),
        (regular[1], tail[:-9]),
        (regular[1], other_tail),
    ]
    vectors = [
        *regular.tolist(),
        *(np.concatenate(part).tolist() for part in [*parts, (np.zeros(32), tail)]),
    ]

    def fit_spy(sample, *args):
        widths.append(sample.shape[1])
        return original_fit(sample, *args)

    monkeypatch.setattr(ProductQuantizer, "fit", fit_spy)
    result = find_embedding_duplicates(
        table(spark, enumerate(vectors), SCHEMA), VectorSearch(recall=1)
    )
    linked_rows = sorted(row[:3] for row in result.where("n_links > 0").collect())
    assert widths == [32] and linked_rows == [
        (0, 1, 0),
        (800, 1, 0),
        (801, 1, 801),
        (802, 1, 801),
    ]
