"""NB-SVM: a linear SVM on binary features scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each sample is an array of distinct feature indices. The SVM is trained by dual coordinate descent on the hinge loss
(Hsieh et al., 2008), and a sigmoid fitted on held-out margins calibrates its probabilities (Platt scaling).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

SMOOTHING = 1.0
MAX_EPOCHS = 20
TOLERANCE = 0.1
CALIBRATION_SHARE = 5
NEWTON_STEPS = 50
# Prior for the calibration slope, used as is when there is too little held-out data.
DEFAULT_SLOPE = 2.0
_EPSILON = 1e-12


@dataclass(frozen=True)
class NbSvm:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = DEFAULT_SLOPE
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        cost: float,
        seed: int,
    ) -> "NbSvm":
        """Fit on pre-shuffled samples. If either class is missing, the model predicts the smoothed positive rate."""
        n_positive = int(labels.sum())
        n_negative = int((~labels).sum())
        if not (n_positive and n_negative):
            zeros = np.zeros(n_features, np.float32)
            return cls(
                zeros,
                zeros,
                0.0,
                shift=float(np.log((n_positive + 1) / (n_negative + 1))),
            )
        model = cls._fit_margins(samples, labels, n_features, cost, seed)
        n_holdout = len(labels) // CALIBRATION_SHARE
        if len(set(labels[:n_holdout])) < 2 or len(set(labels[n_holdout:])) < 2:
            return model
        calibration_model = cls._fit_margins(
            samples[n_holdout:], labels[n_holdout:], n_features, cost, seed
        )
        margins = np.concatenate(
            [
                calibration_model.margins(x, np.array([0, len(x)]))
                for x in samples[:n_holdout]
            ]
        )
        slope, shift = _fit_sigmoid(margins, labels[:n_holdout])
        return replace(model, slope=slope, shift=shift)

    @classmethod
    def _fit_margins(
        cls,
        samples: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        cost: float,
        seed: int,
    ) -> "NbSvm":
        classes = labels.astype(np.intp)
        priors = np.bincount(classes) / len(classes)
        # Smooth in proportion to the class priors so that unseen features get a log-count ratio of 0.
        counts = np.repeat(2 * SMOOTHING * priors[:, None], n_features, axis=1)
        for sample, label in zip(samples, classes):
            counts[label, sample] += 1

        def compute_log_ratios(feature_counts: np.ndarray) -> np.ndarray:
            return np.log(
                feature_counts[1] * priors[0] / (feature_counts[0] * priors[1])
            ).astype(np.float32)

        # Use leave-one-out counts; otherwise a sample's rare n-grams would leak its label.
        scaled = []
        for sample, label in zip(samples, classes):
            ratios = compute_log_ratios(counts[:, sample] - np.eye(2)[:, label, None])
            scaled.append(ratios / np.float32(max(np.linalg.norm(ratios), 1.0)))
        weights, bias = dual_coordinate_descent(
            samples, scaled, np.where(labels, 1.0, -1.0), n_features, cost, seed
        )
        return cls(compute_log_ratios(counts), weights.astype(np.float32), bias)

    def margins(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sample's margin, clipping its scaled vector to unit L2 norm. Samples must be non-empty."""
        scaled = self.ratios[indices].astype(np.float64)
        norms = np.sqrt(np.add.reduceat(scaled * scaled, offsets[:-1]))
        return (
            np.add.reduceat(scaled * self.weights[indices], offsets[:-1])
            / np.maximum(norms, 1.0)
            + self.bias
        )

    def probabilities(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(indices, offsets) + self.shift)


def dual_coordinate_descent(
    indices: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    y: np.ndarray,
    n_features: int,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss."""
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(indices)
    hessian_diag = [float(value @ value) + 1 for value in values]
    y = y.tolist()
    rng = np.random.default_rng(seed)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(indices)).tolist():
            gradient = y[row] * (float(weights[indices[row]] @ values[row]) + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if abs(step) > _EPSILON:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[indices[row]] += step * y[row] * values[row]
                bias += step * y[row]
        if max_violation < TOLERANCE:
            break
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and shift by damped Newton steps, L2-regularised towards the defaults to stabilise small samples."""
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    params = prior = np.array([DEFAULT_SLOPE, 0.0])
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T * predicted * (1 - predicted)
        ) @ design_matrix + np.eye(2)
        params = (
            params
            - np.linalg.solve(
                hessian, design_matrix.T @ (predicted - labels) + params - prior
            )
            / 2
        )
    return float(params[0]), float(params[1])
