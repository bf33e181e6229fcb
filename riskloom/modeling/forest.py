"""Boosted trees as flat arrays, with serialization to and from a table that has one row of nodes per tree."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TREE_SCHEMA = """tree_id bigint, nodes array<struct<feature_name: string, split_value: double,
    missing_left: boolean, left_child: int, right_child: int, leaf_value: double, cover: bigint>>"""
# The model is sent to every scoring task; this many nodes take about 100 MB.
MAX_MODEL_NODES = 5_000_000
MAX_TREE_NODES = 2**15
NO_SPLIT = -1
_CELLS_IN_CACHE = 2**17


def find_leaves(
    parent: np.ndarray, column: np.ndarray, threshold: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the leaf index per tree and row for ``values`` of shape (columns, rows); see :class:`Forest`."""
    leaf_chunks = []
    for chunk in np.array_split(
        values, len(parent) * values.shape[1] // _CELLS_IN_CACHE + 1, axis=1
    ):
        leaves = np.zeros((len(parent), chunk.shape[1]), np.int16)
        for split in range(parent.shape[1]):
            goes_right = (leaves == parent[:, split, None]) & (
                chunk[column[:, split]] > threshold[:, split, None]
            )
            np.maximum(leaves, goes_right * np.int16(split + 1), out=leaves)
        leaf_chunks.append(leaves)
    return np.concatenate(leaf_chunks, axis=1)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length numeric arrays to a (rows, width) matrix, with NaN for null."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


@dataclass(frozen=True, eq=False)
class Forest:
    """Trees stored as split arrays of shape (trees, splits) and leaf arrays of shape (trees, splits + 1).

    A tree starts as leaf 0. Split k divides leaf ``parent[k]``: rows whose ``feature[k]`` exceeds
    ``threshold[k]`` move to the new leaf k + 1, and the others keep their leaf index. Smaller trees are padded
    with ``NO_SPLIT``. This layout allows vectorized traversal of all trees for a batch of rows.
    """

    features: tuple[str, ...]
    parent: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    @classmethod
    def blank(
        cls, features: Sequence[str], num_trees: int, num_splits: int
    ) -> "Forest":
        split_shape = (num_trees, num_splits)
        leaf_shape = (num_trees, num_splits + 1)
        return cls(
            tuple(features),
            parent=np.full(split_shape, NO_SPLIT, np.int16),
            feature=np.zeros(split_shape, np.int32),
            threshold=np.zeros(split_shape),
            missing_left=np.ones(split_shape, bool),
            leaf_value=np.zeros(leaf_shape),
            cover=np.zeros(leaf_shape, np.int64),
        )

    @property
    def used_features(self) -> np.ndarray:
        return np.unique(self.feature[self.parent != NO_SPLIT])

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Sum the leaf values across trees for ``values`` of shape (rows, features), treating NaN as missing."""
        # NaN never exceeds a threshold, so splits that send missing values right read a copy with NaN set to inf.
        augmented_values = np.ascontiguousarray(
            np.hstack([values, np.where(np.isnan(values), np.inf, values)]).T
        )
        column = self.feature + len(self.features) * ~self.missing_left
        return sum(
            map(
                np.take,
                self.leaf_value,
                find_leaves(self.parent, column, self.threshold, augmented_values),
            )
        )

    def branch_totals(self, per_leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum a per-leaf quantity over the left and right subtrees of every split."""
        subtree_totals = per_leaf.copy()
        tree_ids = np.arange(len(self.parent))
        left, right = np.zeros((2, *self.parent.shape), per_leaf.dtype)
        for split in reversed(range(self.parent.shape[1])):
            active = tree_ids[self.parent[:, split] != NO_SPLIT]
            left[active, split], right[active, split] = (
                subtree_totals[active, self.parent[active, split]],
                subtree_totals[active, split + 1],
            )
            subtree_totals[active, self.parent[active, split]] += right[active, split]
        return left, right

    def importances(self) -> np.ndarray:
        """Return the fraction of tree output variance explained by each feature's splits."""
        left_count, right_count = self.branch_totals(self.cover.astype(float))
        left_sum, right_sum = self.branch_totals(self.cover * self.leaf_value)
        mean_diff = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
            right_count, 1
        )
        variance = (
            left_count
            * right_count
            / np.maximum(left_count + right_count, 1)
            * mean_diff**2
        )
        totals = np.bincount(self.feature.ravel(), variance.ravel(), len(self.features))
        return totals / (totals.sum() or 1.0)


def forest_from_table(
    trees_df: DataFrame, features: Sequence[str] | None = None
) -> Forest:
    """Load a forest from a table of trees. ``features`` defaults to the sorted feature names used in splits."""
    num_trees, max_nodes = trees_df.selectExpr("count(*)", "max(size(nodes))").first()
    if num_trees == 0:
        raise ValueError("The model has no trees")
    if max_nodes > MAX_TREE_NODES or num_trees * max_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"{num_trees} trees of up to {max_nodes} nodes are too large to send to every task"
        )
    node_lists = trees_df.toArrow().sort_by("tree_id")["nodes"].combine_chunks()
    if features is None:
        features = sorted(
            node_lists.flatten().field("feature_name").drop_null().unique().to_pylist()
        )
    feature_index = {name: index for index, name in enumerate(features)}

    forest = Forest.blank(features, num_trees, max_nodes // 2)
    for tree, nodes in enumerate(node_list.as_py() for node_list in node_lists):
        stack, split = [(nodes[0], 0)], 0
        while stack:
            node, leaf = stack.pop()
            if node["feature_name"] is None:
                forest.leaf_value[tree, leaf], forest.cover[tree, leaf] = (
                    node["leaf_value"],
                    node["cover"],
                )
                continue
            forest.parent[tree, split], forest.feature[tree, split] = (
                leaf,
                feature_index[node["feature_name"]],
            )
            forest.threshold[tree, split] = node["split_value"]
            forest.missing_left[tree, split] = node["missing_left"]
            split += 1
            stack += [
                (nodes[node["left_child"]], leaf),
                (nodes[node["right_child"]], split),
            ]
    return forest


def forest_to_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Serialize a forest to a table of trees. The root is node 0, and split k has children 2k + 1 and 2k + 2."""
    num_trees, num_splits = forest.parent.shape
    leaf_to_node = np.zeros((num_trees, num_splits + 1), int)
    node_to_split, node_to_leaf = np.full((2, num_trees, 2 * num_splits + 1), -1)
    for split in range(num_splits):
        active = np.flatnonzero(forest.parent[:, split] != NO_SPLIT)
        parent_leaves = forest.parent[active, split]
        node_to_split[active, leaf_to_node[active, parent_leaves]] = split
        leaf_to_node[active, parent_leaves], leaf_to_node[active, split + 1] = (
            2 * split + 1,
            2 * split + 2,
        )
    split_counts = (forest.parent != NO_SPLIT).sum(axis=1)
    tree, leaf = np.nonzero(np.arange(num_splits + 1) <= split_counts[:, None])
    node_to_leaf[tree, leaf_to_node[tree, leaf]] = leaf
    branch_covers = np.stack(forest.branch_totals(forest.cover), axis=2).reshape(
        num_trees, 2 * num_splits
    )
    covers = np.column_stack([forest.cover.sum(axis=1), branch_covers])

    tree, node = np.nonzero(np.arange(2 * num_splits + 1) <= 2 * split_counts[:, None])
    split = node_to_split[tree, node]
    leaf = node_to_leaf[tree, node]
    split_indices = pa.array(tree * num_splits + split, mask=split < 0)
    fields = {
        "feature_name": pa.array(forest.features, pa.string())
        .take(forest.feature.ravel())
        .take(split_indices),
        "split_value": pa.array(forest.threshold.ravel()).take(split_indices),
        "missing_left": pa.array(forest.missing_left.ravel()).take(split_indices),
        "left_child": pa.array(2 * split + 1, pa.int32(), mask=split < 0),
        "right_child": pa.array(2 * split + 2, pa.int32(), mask=split < 0),
        "leaf_value": pa.array(forest.leaf_value[tree, leaf], mask=leaf < 0),
        "cover": pa.array(covers[tree, node]),
    }
    offsets = pa.array(np.r_[0, np.cumsum(2 * split_counts + 1)], pa.int32())
    nodes = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), fields)
    )
    return spark.createDataFrame(
        pa.table({"tree_id": np.arange(num_trees), "nodes": nodes}), TREE_SCHEMA
    )
