"""Estimate the accuracy of noisy voters (labelling functions) from their agreement alone.

Each voter outputs 1 or -1, or 0 to abstain. Voters are conditionally independent given the true
class, each with its own accuracy. This is the one-coin model of Dawid and Skene (1979), as used for
data programming by Ratner et al. (2016). Vote pattern counts are sufficient statistics, so Spark
aggregates them once and expectation-maximisation (EM) iterates on those counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Votes = tuple[int, ...]

# There are at most 3 ** n_voters patterns, which bounds the rows collected to the driver.
MAX_VOTERS = 12

# The prior gives each voter this many pseudo-votes at this accuracy, which stabilises the
# estimates for voters that rarely overlap with others.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = 0.85

_TOLERANCE = 1e-7


def count_vote_patterns(df: DataFrame, n_voters: int) -> dict[Votes, int]:
    """Count the rows for each distinct value of the ``votes`` array column."""
    if n_voters > MAX_VOTERS:
        raise ValueError(f"at most {MAX_VOTERS} voters are supported, not {n_voters}")
    return dict(
        sorted((tuple(votes), n) for votes, n in df.groupBy("votes").count().collect())
    )


@dataclass(frozen=True)
class LabelModel:
    """A label model with one accuracy per voter and a uniform class prior."""

    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, pattern_counts: Mapping[Votes, int], n_voters: int) -> "LabelModel":
        """Run EM until the voter accuracies converge."""
        # Single-vote patterns are equally likely at any accuracy and would only slow convergence.
        overlapping = {
            votes: n for votes, n in pattern_counts.items() if sum(map(abs, votes)) > 1
        }
        model = cls((_PRIOR_ACCURACY,) * n_voters)
        while True:
            model, previous = model._improved(overlapping), model
            if math.dist(model.accuracies, previous.accuracies) < _TOLERANCE:
                return model

    def _improved(self, pattern_counts: Mapping[Votes, int]) -> "LabelModel":
        n_correct = [_PRIOR_VOTES * _PRIOR_ACCURACY] * len(self.accuracies)
        n_total = [_PRIOR_VOTES] * len(self.accuracies)
        for votes, n in pattern_counts.items():
            p_positive = self.probability(votes)
            for voter, vote in enumerate(votes):
                if vote:
                    n_correct[voter] += n * (p_positive if vote > 0 else 1 - p_positive)
                    n_total[voter] += n
        # Clamp at 0.5 so that a worse-than-chance voter is ignored rather than inverted.
        return LabelModel(
            tuple(max(0.5, c / t) for c, t in zip(n_correct, n_total, strict=True))
        )

    @property
    def weights(self) -> list[float]:
        """The log-odds weight of each voter."""
        return [math.log(accuracy / (1 - accuracy)) for accuracy in self.accuracies]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability of class 1."""
        log_odds = sum(
            weight * vote for weight, vote in zip(self.weights, votes, strict=True)
        )
        return 1 / (1 + math.exp(-log_odds))

    def posterior(self, votes: Column) -> Column:
        """Return ``probability`` as a Spark expression over an array column of votes."""
        log_odds = sum(
            (votes[i] * weight for i, weight in enumerate(self.weights)), F.lit(0.0)
        )
        return 1 / (1 + F.exp(-log_odds))
