"""Exact isotonic calibration using the pool adjacent violators algorithm (PAVA).

The result does not depend on merge order, so PAVA first runs locally within each range partition.
The remaining pools have strictly increasing default rates, which are distinct fractions, leaving a few dozen pools per
partition in practice. Only these are shuffled for the final per-group merge.
"""

from collections.abc import Hashable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.operators.actions import collect_summary

MAX_POOLS = 2_000_000


@dataclass(frozen=True)
class Isotonic:
    """Non-decreasing calibrator that interpolates linearly between knots and is constant outside their range."""

    scores: list[float]
    probabilities: list[float]

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic_pools(counts: DataFrame, group: str) -> DataFrame:
    """Return the constant segments of each group's least-squares fit, with their score ranges and counts."""
    initial_pools_df = counts.selectExpr(
        f"{group} AS key",
        "score AS lowest",
        "score AS highest",
        "positives",
        "positives + negatives AS tied",
    )
    sorted_df = initial_pools_df.repartitionByRange(
        "key", "lowest"
    ).sortWithinPartitions("key", "lowest")
    partial_pools_df = sorted_df.mapInPandas(_pool_partition, initial_pools_df.schema)
    return partial_pools_df.groupBy("key").applyInPandas(
        _pool_group, initial_pools_df.schema
    )


def fit_isotonics(counts: DataFrame, group: str) -> dict[Hashable, Isotonic]:
    """Fit an isotonic calibrator for each group of score counts."""
    calibrators: dict[Hashable, Isotonic] = {}
    for pool in sorted(
        collect_summary(fit_isotonic_pools(counts, group), "isotonic pools", MAX_POOLS)
    ):
        calibrator = calibrators.setdefault(pool.key, Isotonic([], []))
        for score in sorted({pool.lowest, pool.highest}):
            calibrator.scores.append(score)
            calibrator.probabilities.append(pool.positives / pool.tied)
    return calibrators


def _pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pools = None
    for batch in batches:
        pools = _pool_adjacent_violators(pd.concat([pools, batch]))
    if pools is not None:
        yield pools


def _pool_group(pools: pd.DataFrame) -> pd.DataFrame:
    return _pool_adjacent_violators(pools.sort_values("lowest"))


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools with non-increasing rates until the rates are strictly increasing within each key."""
    keys, min_scores, max_scores, positives, row_counts = (
        pools[name].to_numpy() for name in pools.columns
    )
    while True:
        rates = positives / row_counts
        starts = np.flatnonzero(
            np.r_[True, (rates[1:] > rates[:-1]) | (keys[1:] != keys[:-1])]
        )
        if len(starts) >= len(rates):
            return pd.DataFrame(
                dict(
                    zip(
                        pools.columns,
                        (keys, min_scores, max_scores, positives, row_counts),
                    )
                )
            )
        keys = keys[starts]
        min_scores = min_scores[starts]
        max_scores = np.maximum.reduceat(max_scores, starts)
        positives = np.add.reduceat(positives, starts)
        row_counts = np.add.reduceat(row_counts, starts)
