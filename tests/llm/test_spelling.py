"""Test the bidirectional FM-index and spelling variant grouping against brute force, using synthetic words."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import spelling
from riskloom.llm.fm_index import WordIndex
from riskloom.llm.spelling import (
    VariantConfig,
    group_spelling_variants,
    word_occurrences,
)
from riskloom.sources.scratch import Workspace
from tests.helpers import assert_same_rows, collect_records
from tests.llm.corpus import table, with_conflicting_columns


def is_spelling_variant(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variants(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    deletion_index = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for left, right in (
        pair
        for group in deletion_index.values()
        for pair in combinations(group, 2)
        if is_spelling_variant(*pair)
    ):
        neighbours[left].add(right)
        neighbours[right].add(left)
    top_neighbour = {
        word: min(variants, key=lambda variant: (-counts[variant], variant))
        for word, variants in neighbours.items()
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def build_row(word):
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        stats = {
            "n": counts[word],
            "n_near": len(neighbours[word]),
            "form_n": counts.get(preferred_forms.get(word)),
        }
        return {"word": word, "form": preferred_forms.get(word), "root": root} | stats

    return list(map(build_row, counts))


@given(
    st.sets(st.text("abé😀", min_size=1, max_size=5), min_size=1, max_size=80),
    st.sampled_from([1, 2, 9]),
)
@settings(deadline=None, max_examples=200)
def test_pairs_at_edit_distance_one_are_found_exactly_once(vocabulary, span_length):
    words = list(vocabulary)
    searches = [
        (word_id, span_start, min(span_start + span_length, end))
        for word_id, word in enumerate(words)
        for start, end in ((0, len(word) // 2), (len(word) // 2, len(word)))
        for span_start in range(start, end, span_length)
    ]
    pairs = np.sort(
        WordIndex(words).neighbours(*np.array(searches).T), axis=0
    ).T.tolist()
    assert sorted(pairs) == [
        [a, b]
        for a, b in combinations(range(len(words)), 2)
        if is_spelling_variant(words[a], words[b])
    ]


def test_word_occurrences_extracts_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = table(
        spark, [(1, "ÉCOLE d'Été,x2Y"), (2, None), (3, ""), (None, " Straße×ÿ Āb")]
    )
    actual = Counter(
        map(
            tuple,
            word_occurrences(
                with_conflicting_columns(docs_df).selectExpr("*", "0 AS word")
            ).collect(),
        )
    )
    first_doc_words = ["École", "d", "Été", "x", "y"]
    null_id_words = ["straße×ÿ", "b"]
    assert actual == Counter(
        [
            *((1, word) for word in first_doc_words),
            *((None, word) for word in null_id_words),
        ]
    )


def test_variant_grouping_handles_ties_chains_and_long_words(spark):
    long_word = "".join(random.Random(1).choices("abc", k=1500))
    counts = {"a" * (5 + step): 3 * 2**step for step in range(7)}
    counts |= {
        "colour": 3,
        "color": 6,
        "colours": 6,
        "dolour": 5,
        "rare": 50,
        "rares": 3,
        "colous": 2,
    }
    counts |= {long_word: 6, long_word[:700] + long_word[701:]: 3}
    occurrences = list(Counter(counts).elements())
    docs_df = table(
        spark, [(1, None), (2, ""), *((3, word.title()) for word in occurrences)]
    )
    actual = collect_records(
        group_spelling_variants(
            with_conflicting_columns(word_occurrences(docs_df)).selectExpr(
                "*", "0 AS n"
            )
        )
    )
    assert_same_rows(actual, reference_variants(occurrences))
    by_word = {row["word"]: row for row in actual}
    assert by_word["colour"]["form"] == "color" and by_word["aaaaa"]["root"] == "a" * 11
    assert by_word["rares"]["n_near"] == 0 and by_word[long_word]["n_near"] == 1


def test_common_prefix_block_is_split_without_losing_pairs(spark, either_path):
    rng, max_block_size = random.Random(2), 20
    words = [
        "commonstart" + "".join(suffix)
        for length in (4, 5)
        for suffix in product("abc", repeat=length)
    ]
    occurrences = [word for word in words for _ in range(rng.choice([1, 2, 5, 11]))]
    words_df = table(
        spark, [(None,), *((word,) for word in occurrences)], "word string"
    )
    variants_df = group_spelling_variants(
        words_df, VariantConfig(min_count=1, cell_words=max_block_size)
    )
    assert_same_rows(
        collect_records(variants_df), reference_variants(occurrences, min_count=1)
    )
    with Workspace(spark, "cells") as workspace:
        block_sizes = Counter(
            row["cell"]
            for row in collect_records(
                spelling._build_candidate_blocks(variants_df, max_block_size, workspace)
            )
        )
    assert max(block_sizes.values()) <= max_block_size


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        collect_records(group_spelling_variants(word_occurrences(table(spark, []))))
        == []
    )
    with pytest.raises(ValueError, match="dominance"):
        VariantConfig(dominance=1)
