"""Labeler accuracy estimation from agreement alone, without ground truth (Dawid and Skene, 1979)."""

import math
from collections.abc import Mapping, Sequence

# The prior is equivalent to nine correct votes out of ten for each labeler.
PRIOR_ACCURACY = 0.9
PRIOR_VOTES = 10
MAX_ACCURACY = 0.99
MAX_ITERATIONS = 500
TOLERANCE = 1e-8


def estimate_accuracies(
    pattern_counts: Mapping[tuple[int, ...], int], num_labelers: int
) -> list[float]:
    """Estimate each labeler's accuracy on the votes it casts, using expectation-maximisation.

    ``pattern_counts`` maps each tuple of votes (1, -1, or 0 to abstain) to its number of candidates. The class prior is
    uniform, so patterns with a single vote are uninformative and are excluded. Accuracies are floored at chance (0.5).
    """
    overlapping = {
        votes: count
        for votes, count in pattern_counts.items()
        if sum(map(abs, votes)) > 1
    }
    accuracies = [PRIOR_ACCURACY] * num_labelers
    for _ in range(MAX_ITERATIONS):
        correct, total = [PRIOR_ACCURACY * PRIOR_VOTES] * num_labelers, [
            PRIOR_VOTES
        ] * num_labelers
        for votes, count in sorted(overlapping.items()):
            positive_prob = posterior(votes, accuracies)
            for labeler, vote in enumerate(votes):
                if vote:
                    correct[labeler] += count * (
                        positive_prob if vote > 0 else 1 - positive_prob
                    )
                    total[labeler] += count
        previous = accuracies
        accuracies = [
            min(max(hits / n, 0.5), MAX_ACCURACY) for hits, n in zip(correct, total)
        ]
        if math.dist(previous, accuracies) < TOLERANCE:
            break
    return accuracies


def posterior(votes: Sequence[int], accuracies: Sequence[float]) -> float:
    return 1 / (
        1
        + math.exp(
            -sum(vote * log_odds(accuracy) for vote, accuracy in zip(votes, accuracies))
        )
    )


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
