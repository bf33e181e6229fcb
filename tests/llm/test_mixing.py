"""Tests for source mixing, checked against a reference budget allocation."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from riskloom.llm import queries
from riskloom.llm.mixing import Mixture, assign_cyclic_weights, mix_sources, plan_mix
from tests.helpers import query_records
from tests.llm.corpus import (
    assert_columns_untouched,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def allocate_budget(sizes, weights, budget, max_repeats):
    targets, remaining = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    active = {source for source in sizes if weights.get(source)}
    while active:
        share = remaining / sum(weights[source] for source in active)
        capped = {
            source
            for source in active
            if share * weights[source] > max_repeats * sizes[source]
        }
        targets |= {
            source: min(share * weights[source], max_repeats * sizes[source])
            for source in active
        }
        remaining, active = remaining - sum(targets[source] for source in capped), (
            active - capped if capped else set()
        )
    return targets


def assert_matches_targets(plan, rows, weights, budget, max_repeats):
    doc_sizes = [
        (doc_id, source, len(re.findall(r"[^ \t-\r]+", text or "")))
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in allocate_budget(sizes, weights, budget, max_repeats).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(row.size**2 for row in source_rows)
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= 4 * stddev + 1e-6
        )


def test_sources_reach_targets_and_mix_matches_plan(spark, either_path):
    rows = [
        (n, generate_text(n, 1 + n % 9), ["big", "big", "big", "mid", None][n % 5])
        for n in range(4000)
    ]
    rows += [
        (-1, None, "mid"),
        (-2, "", "blank"),
        (-3, "a\u00a0b\x0bc", "tiny"),
        (-3, "a\u00a0b\x0bc", "tiny"),
    ]
    rows += [
        (None, "no id", "tiny"),
        (-4, generate_text(0, 5000), "unweighted"),
        (-5, "refused", "negative"),
    ]
    weights = {
        "big": 1.0,
        "mid": 0.5,
        None: 0.25,
        "tiny": 5.0,
        "blank": 9.0,
        "absent": 4.0,
    }
    weight_rows = [
        *(weights | {"big": 0.5}).items(),
        ("big", 0.5),
        ("negative", -1.0),
        ("unweighted", None),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS))
    mixture = Mixture(table(spark, weight_rows, WEIGHTS), budget=0.8, max_repeats=3)
    plan = plan_mix(docs, mixture).collect()
    assert_matches_targets(plan, rows, weights, 0.8, 3)

    result = mix_sources(docs.repartition(7), mixture)
    mixed_rows = result.collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert_columns_untouched(result, docs, mixed_rows)


def test_excess_budget_caps_every_source_at_max_repeats(spark):
    docs = table(spark, [(1, "a b", "x"), (2, "c", "y")], DOCS)
    plan = plan_mix(
        docs, Mixture(assign_cyclic_weights(docs, (1, 9)), budget=10, max_repeats=2)
    )
    assert {(row.target, row.copies) for row in plan.collect()} == {(4.0, 2), (2.0, 2)}


def test_assigns_cyclic_weights_to_sources_in_code_point_order(spark):
    sources = ["", "Z", "a", "a10", "a2", "é", "\uffee", "😀", None]
    docs = table(spark, [(1, "", source) for source in sources * 2], DOCS)
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(sources, cycle((3, 1, 2)))
    )


def test_empty_table_returns_empty_plan(spark):
    docs = table(spark, [], DOCS)
    assert plan_mix(docs, queries.build_production_mixture(docs)).count() == 0


def test_query_matches_reference_allocation(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in query_records(data_dir, "FROM documents")
    ]
    plan = queries.source_mix(spark, data_dir).collect()
    assert_matches_targets(
        plan,
        rows,
        dict(zip(sorted({row[2] for row in rows}), cycle((3, 1, 2)))),
        1.5,
        2,
    )
    assert all(row.taken == row.copies * row.size for row in plan)
