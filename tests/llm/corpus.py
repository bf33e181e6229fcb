"""Helpers for building small test corpora. All text is synthetic."""

import random

from riskloom.operators.frames import create_local_dataframe

SCHEMA = "doc_id long, text string"
# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size",
    "kept",
    "row",
    "bytes",
    "count",
    "score",
    "rate",
    "shard",
    "block",
    "_key",
    "_salt",
    "a.b",
)


def table(spark, rows, schema=SCHEMA, partitions=3):
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_untouched(result_df, source_df, rows):
    assert result_df.columns == source_df.columns
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def words(seed, count):
    """Generate random words from a vocabulary large enough that different seeds share no shingles."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def smallest_connected(ids, edges):
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}
