"""Quantile binning, which reduces a training row to one byte per feature. Bin 0 holds missing values."""

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskloom.modeling.forest import as_matrix
from riskloom.operators.actions import collect_summary
from riskloom.operators.quantiles import explode_numeric_values
from riskloom.operators.running import running_totals
from riskloom.sources.scratch import Workspace

DEFAULT_BINS = 32
MAX_BINS = 256


def compute_bin_edges(
    df: DataFrame, column: str, width: int, bins: int = DEFAULT_BINS
) -> np.ndarray:
    """Compute the upper bin edges for an array column of ``width`` features, as a (features, bins) matrix.

    A feature with fewer distinct values than bins gets one bin per value; the others are split at exact quantiles,
    regardless of file layout. Each edge is the midpoint between two observed values, and unused edges are infinite.
    """
    if not 3 <= bins <= MAX_BINS:
        raise ValueError(f"There must be 3 to {MAX_BINS} bins, not {bins}")
    values = explode_numeric_values(df, column).filter("value IS NOT NULL")
    counts = values.groupBy("column_index", "value").agg(
        expr("count(*) AS weight"), expr("1L AS kinds")
    )
    with Workspace(df.sparkSession, "binning") as workspace:
        ranked = running_totals(
            workspace.store(counts),
            ["column_index"],
            ["value"],
            ["weight", "kinds", "value"],
            True,
        )

    def bin_expr(position: str) -> str:
        return f"floor(({position}) / weight_total * {bins - 1})"

    crosses_quantile = f"{bin_expr('weight_running - weight / 2')} < {bin_expr('weight_running + weight_next / 2')}"
    boundaries = ranked.filter(
        f"value_next IS NOT NULL AND (kinds_total < {bins} OR {crosses_quantile})"
    )
    boundary_rows = collect_summary(
        boundaries.select("column_index", "value", "value_next"),
        "bin edges",
        width * bins,
    )
    edges = np.full((width, bins), np.inf)
    edges[:, 0] = -sys.float_info.max
    edge_counts = np.ones(width, int)
    for feature, lower, upper in sorted(boundary_rows):
        edges[feature, edge_counts[feature]] = min(
            lower / 2 + upper / 2, np.nextafter(upper, lower)
        )
        edge_counts[feature] += 1
    return edges


def bin_features(column: str, edges: np.ndarray) -> Column:
    """Convert an array column of feature values to a binary column of bin indices."""

    @arrow_udf("binary")
    def to_bins(rows: pa.Array) -> pa.Array:
        values = as_matrix(rows, len(edges))
        bins = np.column_stack(
            [
                np.searchsorted(feature_edges, feature)
                for feature_edges, feature in zip(edges, values.T)
            ]
        )
        bins = np.where(np.isnan(values), 0, bins).astype(np.uint8)
        return pa.array([row.tobytes() for row in bins], pa.binary())

    return to_bins(column)


def downsample_edges(edges: np.ndarray, max_edges: int) -> np.ndarray:
    """Keep an evenly spaced subset of at most ``max_edges`` interior edges per feature."""
    downsampled = np.full(edges.shape, np.inf)
    for feature_edges, output_edges in zip(edges, downsampled):
        bins = int(np.isfinite(feature_edges).sum())
        target_bins = min(bins, max_edges + 1)
        output_edges[:target_bins] = feature_edges[
            np.rint(np.arange(target_bins) * bins / target_bins).astype(int)
        ]
    return downsampled


def rebin_features(
    column: str, edges: np.ndarray, downsampled_edges: np.ndarray
) -> Column:
    """Remap a column produced by :func:`bin_features` to the bins defined by a subset of its edges."""
    bin_map = np.array(list(map(np.searchsorted, downsampled_edges, edges)), np.uint8)

    @arrow_udf("binary")
    def merge_bins(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in bin_map[np.arange(len(bin_map)), to_bin_matrix(rows)]
            ],
            pa.binary(),
        )

    return merge_bins(column)


def to_bin_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column produced by :func:`bin_features` to a (rows, features) matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )
