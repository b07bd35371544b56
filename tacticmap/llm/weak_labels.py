"""Weak supervision: combine noisy heuristic votes into probabilistic labels without ground truth.

Uses the one-coin Dawid-Skene (1979) label model, as in data programming (Ratner et al., 2016):
each labeling function has its own accuracy when it votes, and errs independently of the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

# Each function has three outcomes, so this limits distinct vote patterns to about half a million.
MAX_LABELING_FUNCTIONS = 12

_PRIOR_ACCURACY = 0.75
_PRIOR_VOTES = 4
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class LabelingFunction(NamedTuple):
    """A heuristic with two SQL conditions on ``text_profile.Signals``; abstains if neither holds."""

    name: str
    good_if: str = "false"
    bad_if: str = "false"
    min_words: int = 20

    def vote(self) -> Column:
        """Return a column that is 1 for good, -1 for bad and 0 for abstain."""
        return expr(
            f"CASE WHEN n_words < {self.min_words} THEN 0"
            f" WHEN {self.bad_if} THEN -1 WHEN {self.good_if} THEN 1 ELSE 0 END"
        )


# One bad signal is enough for a negative vote. A positive vote requires different kinds of prose
# signal, because spam made of repeated real words passes some of the checks.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "plain words", "plain >= 0.85 AND repeated_pairs < 0.3", "plain < 0.6"
    ),
    LabelingFunction(
        "stop words", "stop_words >= 0.1 AND variety >= 0.8", "stop_words < 0.04", 25
    ),
    LabelingFunction(
        "sentences",
        "sentence_ends >= 0.03 AND stutter < 0.1",
        "sentence_ends < 0.01",
        25,
    ),
    LabelingFunction(
        "vocabulary", "variety >= 0.88 AND punctuated < 0.35", "variety < 0.7"
    ),
    LabelingFunction("punctuation", bad_if="punctuated > 0.5"),
    LabelingFunction("repeated pairs", bad_if="repeated_pairs > 0.6"),
    LabelingFunction("dominant word", bad_if="top_word > 0.3"),
    LabelingFunction("stutter", bad_if="stutter > 0.3", min_words=4),
    LabelingFunction("shouting", bad_if="capitals > 0.5", min_words=4),
    LabelingFunction("symbols", bad_if="symbolic > 0.25", min_words=4),
)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))


def votes_column(labeling_functions: Sequence[LabelingFunction]) -> Column:
    """Return an array column with each labeling function's vote on a row of signals."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"a label model takes 1 to {MAX_LABELING_FUNCTIONS} labellers")
    return array(*(lf.vote() for lf in labeling_functions))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeling function's accuracy when it votes."""

    good_fraction: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each row of ``votes``."""
        return sigmoid(
            _log_odds(self.good_fraction) + votes @ _log_odds(self.accuracies)
        )


def fit_label_model(votes_df: DataFrame, n_labeling_functions: int) -> LabelModel:
    """Fit the label model to the ``votes`` column of all documents by expectation-maximisation.

    Documents with the same votes have the same posterior, so Spark counts each vote pattern once
    and EM iterates over those counts. Pseudocounts keep the accuracy of a low-coverage labeling
    function away from 0 and 1.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in pattern_counts]).reshape(
        -1, n_labeling_functions
    )
    counts = np.array([row["count"] for row in pattern_counts], float)
    model = LabelModel(0.5, np.full(n_labeling_functions, _PRIOR_ACCURACY))
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = _smoothed(expected_correct, counts @ abs(votes))
        max_delta = abs(accuracies - model.accuracies).max()
        model = LabelModel(_smoothed(expected_good.sum(), counts.sum()), accuracies)
        if max_delta < _TOLERANCE:
            break
    return model


def _smoothed(
    count: np.ndarray | float, total: np.ndarray | float
) -> np.ndarray | float:
    return (count + _PRIOR_ACCURACY * _PRIOR_VOTES) / (total + _PRIOR_VOTES)
