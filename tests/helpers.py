"""Result comparison helpers and slow but simple reference implementations."""

import math
from datetime import date
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def collect_records(df):
    return df.toArrow().to_pylist()


def get_scan_metrics(df):
    """Return the metrics of each scan node. ``df`` must have been collected with adaptive execution disabled."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [scans.apply(index).metrics() for index in range(scans.size())]
    names = ("numOutputRows", "numPartitions")
    return [
        {name: metrics.apply(name).value() for name in names if metrics.contains(name)}
        for metrics in scan_metrics
    ]


def query_records(data_dir, sql):
    """Run a DuckDB query over a directory of Parquet tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def is_close(actual, expected):
    if isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[name], expected[name]) for name in expected
        )
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        exact_values = [
            repr(value) for value in values if isinstance(value, int | str | date)
        ]
        return exact_values, [
            float(f"{value:.7g}") for value in values if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        diffs = {
            name: (row[name], expected_row[name])
            for name in expected_row
            if not is_close(row[name], expected_row[name])
        }
        assert not diffs, f"{diffs} in {expected_row}"


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels != 1]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def rank_correlation(first, second):
    pairs = pd.DataFrame({"first": first, "second": second}).dropna()
    return pairs["first"].rank().corr(pairs["second"].rank())


def expected_tree_value(nodes, row, known_features=None, node_index=0):
    """Return the expected tree output given ``known_features`` (default: all), weighting other splits by cover."""
    node = nodes[node_index]
    feature = node["feature_name"]
    if feature is None:
        return node["leaf_value"]
    left = node["left_child"]
    right = node["right_child"]
    if known_features is None or feature in known_features:
        goes_left = (
            node["missing_left"]
            if row[feature] is None
            else row[feature] <= node["split_value"]
        )
        return expected_tree_value(
            nodes, row, known_features, left if goes_left else right
        )
    return (
        sum(
            nodes[child]["cover"]
            * expected_tree_value(nodes, row, known_features, child)
            for child in (left, right)
        )
        / node["cover"]
    )


def brute_force_shapley(trees, row):
    values = {}
    for nodes in trees:
        features = {node["feature_name"] for node in nodes} - {None}
        subsets = [
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        ]
        outputs = {
            subset: expected_tree_value(nodes, row, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in features - subset:
                weight = 1 / (len(features) * math.comb(len(features) - 1, len(subset)))
                values[feature] = values.get(feature, 0.0) + weight * (
                    outputs[subset | {feature}] - outputs[subset]
                )
    return values


def make_leaf(value, cover):
    return {"value": value, "cover": cover}


def split(feature, threshold, missing_left, left, right):
    return {
        "test": (feature, threshold, missing_left),
        "children": (left, right),
        "cover": left["cover"] + right["cover"],
    }


def as_nodes(root):
    """Flatten a tree built with :func:`split` and :func:`make_leaf` into the stored node list format."""
    fields = (
        "feature_name",
        "split_value",
        "missing_left",
        "left_child",
        "right_child",
        "leaf_value",
        "cover",
    )
    queue, nodes = [root], []
    for node in queue:
        if "children" in node:
            nodes.append(
                (*node["test"], len(queue), len(queue) + 1, None, node["cover"])
            )
            queue.extend(node["children"])
        else:
            nodes.append((None, None, None, None, None, node["value"], node["cover"]))
    return [dict(zip(fields, node)) for node in nodes]
