"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from riskloom.llm.joins import join_skewed
from riskloom.sources.scratch import Workspace


def find_connected_components(
    input_edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest ID in its component.

    The number of iterations grows logarithmically with the longest path. No step collects adjacency lists, so the
    algorithm tolerates heavy skew, such as one node with a third of all edges.
    """
    id_columns = input_edges.columns
    directed_edges = input_edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = workspace.store(directed_edges.filter("node <> root").distinct())
    steps = [_large_star, _small_star]
    while not _is_star_forest(edges):
        edges = workspace.store(steps[0](edges).distinct())
        steps.reverse()
    return edges


def with_component(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Add a ``component`` column with the root of each row's ID, falling back to the ID itself."""
    joined_df = df.join(roots.withColumnRenamed("node", key), key, "left")
    return joined_df.withColumn("component", coalesce("root", key)).drop("root")


def union_in_place(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on index pairs within a task, updating ``roots`` to the smallest index in each component."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest ID among the node and its neighbours."""
    joined_df = join_skewed(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "node",
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = join_skewed(edges, _min_neighbours(edges), "node", "root")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0
