"""Sigmoid calibration with smoothed labels (Platt, 1999)."""

from collections import defaultdict
from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.operators.actions import collect_summary
from riskloom.operators.frames import create_local_dataframe

WARM_START_BINS = 512
MAX_NEWTON_STEPS = 200
# Convergence is quadratic, so the error after a final step of this size is roughly the tolerance squared.
STEP_TOLERANCE = 1e-6

# Cross-entropy loss, gradient and Hessian with respect to (slope, intercept).
# ``tied`` is the number of rows with a given score, and ``wanted`` is the sum of their smoothed labels.
_NEWTON_TERMS = (
    "tied * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - wanted * margin",
    "(tied * fitted - wanted) * x",
    "tied * fitted - wanted",
    "tied * fitted * (1 - fitted) * x * x",
    "tied * fitted * (1 - fitted) * x",
    "tied * fitted * (1 - fitted)",
)


def expit(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1.0 / (1.0 + np.exp(np.minimum(-margin, 700.0)))


@dataclass(frozen=True)
class Sigmoid:
    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return expit(self.slope * scores + self.intercept)


class _BinnedGroup:
    """A group's scores in a few hundred bins, rescaled to about [-1, 1] to keep the Hessian well conditioned."""

    def __init__(self, bins: list[tuple]):
        mean_scores, positives, negatives, min_scores, max_scores = np.array(
            sorted(bins), dtype=float
        ).T
        self.tied = positives + negatives
        score_range = float(max_scores.max() - min_scores.min())
        self.centre = float(
            np.average(mean_scores, weights=self.tied) if score_range else min_scores[0]
        )
        self.scale = score_range or 1.0
        self.high_label = float((positives.sum() + 1) / (positives.sum() + 2))
        self.low_label = float(1 / (negatives.sum() + 2))
        self.wanted = positives * self.high_label + negatives * self.low_label
        self.x = (
            (mean_scores - self.centre) / self.scale if score_range else np.zeros(1)
        )

    def newton_terms(self, slope: float, intercept: float) -> np.ndarray:
        margin = slope * self.x + intercept
        loss = self.tied * np.logaddexp(0, margin) - self.wanted * margin
        residual = self.tied * expit(margin) - self.wanted
        curvature = self.tied * expit(margin) * expit(-margin)
        terms = [
            loss,
            residual * self.x,
            residual,
            curvature * self.x**2,
            curvature * self.x,
            curvature,
        ]
        return np.sum(terms, axis=1)


def fit_sigmoids(counts: DataFrame, group: str) -> dict[Hashable, Sigmoid]:
    """Fit a sigmoid for each group by minimising cross-entropy. ``counts`` should be materialized.

    A fit on binned scores provides a warm start. Newton steps over the full counts then refine it to the exact
    solution, using one aggregation per step for all groups. Two passes usually suffice.
    """
    binned_df = counts.groupBy(group, expr(f"floor(score * {WARM_START_BINS})")).agg(
        expr("sum(score * (positives + negatives)) / sum(positives + negatives)"),
        *map(expr, ("sum(positives)", "sum(negatives)", "min(score)", "max(score)")),
    )
    bins = defaultdict(list)
    for key, _, *bin_stats in collect_summary(
        binned_df, "score bins", max_rows=1_000_000
    ):
        bins[key].append(tuple(bin_stats))
    groups = {key: _BinnedGroup(group_bins) for key, group_bins in bins.items()}
    if not groups:
        return {}

    def compute_binned_terms(params: np.ndarray) -> np.ndarray:
        return np.array(
            [
                summary.newton_terms(*group_params)
                for summary, group_params in zip(groups.values(), params)
            ]
        )

    def compute_exact_terms(params: np.ndarray) -> np.ndarray:
        return _aggregate_terms(counts, group, groups, params)

    params = _minimise(
        compute_exact_terms, _minimise(compute_binned_terms, np.zeros((len(groups), 2)))
    )
    return {
        key: Sigmoid(
            slope / summary.scale, intercept - slope * summary.centre / summary.scale
        )
        for (key, summary), (slope, intercept) in zip(groups.items(), params.tolist())
    }


def _aggregate_terms(
    counts: DataFrame, group: str, groups: dict, params: np.ndarray
) -> np.ndarray:
    fields = ("centre", "scale", "high_label", "low_label", "slope", "intercept")
    rows = [
        (
            key,
            summary.centre,
            summary.scale,
            summary.high_label,
            summary.low_label,
            *group_params,
        )
        for (key, summary), group_params in zip(groups.items(), params.tolist())
    ]
    schema = f"{group} {dict(counts.dtypes)[group]}, " + ", ".join(
        f"{field} double" for field in fields
    )
    terms_df = counts.join(
        broadcast(create_local_dataframe(counts.sparkSession, rows, schema)), group
    ).selectExpr(
        group,
        "positives + negatives AS tied",
        "positives * high_label + negatives * low_label AS wanted",
        "(score - centre) / scale AS x",
        "slope * x + intercept AS margin",
        "1 / (1 + exp(-margin)) AS fitted",
    )
    totals_df = terms_df.groupBy(group).agg(
        *(expr(f"sum({term})") for term in _NEWTON_TERMS)
    )
    totals_by_group = {
        key: totals for key, *totals in collect_summary(totals_df, "groups")
    }
    return np.array([totals_by_group[key] for key in groups])


def _minimise(
    compute_terms: Callable[[np.ndarray], np.ndarray], params: np.ndarray
) -> np.ndarray:
    """Run damped Newton iterations for all groups at once, retrying with half the step where the loss increases."""
    terms = compute_terms(params)
    damping = np.ones((len(params), 1))
    for _ in range(MAX_NEWTON_STEPS):
        hessians = terms[:, [3, 4, 4, 5]].reshape(-1, 2, 2)
        steps = np.einsum("gij,gj->gi", np.linalg.pinv(hessians), terms[:, 1:3])
        if np.all(np.abs(steps) <= STEP_TOLERANCE * (1 + np.abs(params))):
            return params - steps
        trial_params = params - damping * steps
        trial_terms = compute_terms(trial_params)
        accepted = trial_terms[:, :1] <= terms[:, :1] * (1 + 1e-10)
        params = np.where(accepted, trial_params, params)
        terms = np.where(accepted, trial_terms, terms)
        damping = np.where(accepted, 1.0, damping / 2)
    raise ArithmeticError(
        f"Sigmoid calibration did not converge in {MAX_NEWTON_STEPS} steps"
    )
