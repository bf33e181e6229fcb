"""Tests for DartMinHash signatures and near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import near_dedup, queries
from riskloom.llm.dart_minhash import Regions, compute_signatures
from riskloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import query_records
from tests.llm.corpus import (
    assert_columns_untouched,
    generate_text,
    smallest_connected,
    table,
    with_conflicting_columns,
    words,
)


def count_shingles(text):
    tokens = (text or "").lower().split()
    return Counter(
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(rows):
    """Cluster documents by comparing every pair that shares at least one shingle."""
    doc_shingles = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    inverted_index = defaultdict(list)
    for position, (_, shingles) in enumerate(doc_shingles):
        for shingle in shingles:
            inverted_index[shingle].append(position)
    pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (doc_shingles[a][0], doc_shingles[b][0])
        for a, b in pairs
        if similarity(doc_shingles[a][1], doc_shingles[b][1]) >= 0.8
    ]
    return smallest_connected([doc_id for doc_id, _ in doc_shingles], edges)


def apply_random_edits(original, num_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for position, word in zip(
        rng.sample(range(len(edited)), num_edits), words(seed, num_edits)
    ):
        edited[position] = word
    return " ".join(edited)


def make_adversarial_corpus():
    """Build similarity chains, variants of an omitted text, exact duplicates, and pairs among texts with a long shared prefix."""
    chain_words = words("chain", 200)
    base_words = words("cloud", 120)
    prefix = generate_text("passage", 70)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        apply_random_edits(base_words, 1 + n % 3, f"cloud {n}") for n in range(90)
    ]
    texts += [generate_text("copied", 30)] * 150
    texts += [
        f"{prefix} {generate_text(f'tail {n // 2}', 3)} {generate_text(f'end {n}', 8)}"
        for n in range(120)
    ]
    texts += [generate_text(f"single {n}", 40) for n in range(50)]
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two words more"),
    ],
    *[
        (10, generate_text("edge", 12)),
        (11, generate_text("edge", 14)),
        (12, generate_text("below", 12)),
        (13, generate_text("below", 15)),
    ],
    *[
        (20, generate_text("long", 60_000)),
        (21, apply_random_edits(words("long", 60_000), 500, 1)),
        (22, generate_text("long", 30_000)),
    ],
    *[
        (30, "a row twice"),
        (30, "a row twice"),
        (31, "one id"),
        (31, "with two texts"),
        (32, "one id"),
    ],
    *[
        (None, "two words"),
        (None, "two words"),
        (40, "la " * 50),
        (41, "la " * 55),
        (42, "la " * 500),
    ],
]


def test_signature_match_rate_approximates_weighted_jaccard_similarity():
    base = words(0, 300)
    texts = [
        " ".join(base),
        apply_random_edits(base, 5, 1),
        apply_random_edits(base, 30, 2),
        " ".join(base * 3),
        " ".join(base[:20]),
        "",
    ]
    signatures = compute_signatures(Regions.of(pa.array(texts), 5), 2000)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(count_shingles(texts[a]), count_shingles(texts[b]))
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.04
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(n, 3**n) for n in range(8)]
    batch_signatures = compute_signatures(Regions.of(pa.array(texts), 5), 160)
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            compute_signatures(Regions.of(pa.array([text]), 5), 160)[0], signature
        )


@pytest.mark.parametrize(
    "settings",
    [
        SimilarityConfig(),
        SimilarityConfig(block_weight=900, tile_rows=7, party_rows=3),
        SimilarityConfig(block_weight=300, tile_rows=7, crowd_rows=3),
    ],
    ids=["default", "small tiles", "crowded buckets"],
)
def test_clusters_match_brute_force(spark, as_if_large, settings):
    rows = make_adversarial_corpus() + [
        (doc_id and -doc_id, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    clusters = brute_force_clusters(rows) | {None: None}
    result = find_near_duplicates(table(spark, rows), settings).collect()
    assert Counter(map(tuple, result)) == Counter(
        (n, clusters[n], n == clusters[n]) for n, _ in rows
    )


def test_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    result = drop_near_duplicates(docs)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 4, 6, 10, 12, 13, 20, 22, 30, 31, None, None, 40, 42]
    )
    assert [row.text for row in rows if row.doc_id == 31] == ["with two texts"]
    assert_columns_untouched(result, docs, rows)


def test_empty_table_returns_empty_report(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in query_records(data_dir, "FROM documents")
    ]
    clusters = {
        row.doc_id: row.class_id
        for row in queries.near_duplicates(spark, data_dir).collect()
    }
    assert clusters == brute_force_clusters(rows) and len(set(clusters.values())) < len(
        {text for _, text in rows}
    )


def test_length_filter_prunes_templated_texts_before_screening(spark, monkeypatch):
    """Full-length texts have pairwise similarity 0.73. The text with 12 unique words matches only those with up to 29."""
    template = generate_text("template", 170)
    screened_ids = []
    original_screen = near_dedup._NearDuplicateSearch._screen
    suffix_lengths = {doc_id: 30 for doc_id in range(3_000)} | {
        3_000: 12,
        3_001: 29,
        3_002: 25,
    }
    rows = [
        (n, " ".join([template, *(f"own{n}x{position}" for position in range(length))]))
        for n, length in suffix_lengths.items()
    ]

    def screen_spy(search, members):
        screened_ids.extend(row.doc_id for row in members.select("doc_id").collect())
        return original_screen(search, members)

    monkeypatch.setattr(near_dedup._NearDuplicateSearch, "_screen", screen_spy)
    result = near_dedup.find_near_duplicates(
        table(spark, rows, "doc_id long, text string")
    )
    assert sorted(result.filter("NOT kept").select("doc_id", "class_id").collect()) == [
        (3_001, 3_000),
        (3_002, 3_000),
    ]
    assert set(screened_ids) <= {3_000, 3_001, 3_002}
