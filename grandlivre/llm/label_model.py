"""Estimate labelling rule accuracies without ground-truth labels (Dawid and Skene, 1979).

Each rule votes ``YES`` or ``NO`` on a row, or abstains. Votes are assumed conditionally independent
given the row's latent class. Spark counts the rows per vote pattern over the full dataset, and
expectation-maximisation then runs on these counts, of which there are at most 3 ** rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

YES, ABSTAIN, NO = 1, 0, -1
MAX_RULES = 12
# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
_BELIEF, _BELIEF_VOTES = 0.8, 1.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-8


def vote(yes: Column | None = None, no: Column | None = None) -> Column:
    """Build a rule's vote column. ``NO`` overrides ``YES``, and null conditions count as false."""
    always_false = lit(False)
    return (
        when(always_false if no is None else no, NO)
        .when(always_false if yes is None else yes, YES)
        .otherwise(ABSTAIN)
    )


@dataclass(frozen=True)
class LabelModel:
    """A fitted model: the class prior of ``YES``, and each rule's accuracy and ``evidence``.

    A rule's evidence holds the log-likelihood ratios of its ``NO``, ``ABSTAIN`` and ``YES`` votes.
    """

    prior: float
    accuracies: Mapping[str, float]
    evidence: Mapping[str, Sequence[float]]

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability of ``YES``."""
        terms = [
            lit(list(ratios))[votes[rule] - NO]
            for rule, ratios in self.evidence.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(_log_odds(self.prior)))))


def fit_label_model(
    df: DataFrame, votes: Mapping[str, Column], specialists: bool = False
) -> LabelModel:
    """Fit the model to the votes on all rows. Empty input returns the priors unchanged.

    By default, each rule has its own class-conditional vote probabilities. Set ``specialists`` when
    rules apply only to certain kinds of rows, so abstentions carry no information about the class.
    Each rule then has a single accuracy, and the class prior is uniform.
    """
    if len(votes) > MAX_RULES:
        raise ValueError(
            f"At most {MAX_RULES} rules, which keeps the patterns of votes few"
        )
    patterns = df.groupBy(
        *[vote_col.alias(rule) for rule, vote_col in votes.items()]
    ).count()
    table = np.array(sorted(patterns.collect()), float).reshape(-1, len(votes) + 1)
    one_hot = table[:, :-1, None] == [NO, ABSTAIN, YES]
    counts = table[:, -1]

    pseudo_counts = np.array([1 - _BELIEF, 1, _BELIEF]) * _BELIEF_VOTES
    prior = 0.5
    evidence = np.tile(np.log(pseudo_counts / pseudo_counts[::-1]), (len(votes), 1))
    for _ in range(_MAX_ITERATIONS):
        expected_yes = counts / (
            1 + np.exp(-_log_odds(prior) - (one_hot * evidence).sum(axis=(1, 2)))
        )
        # Expected counts of incorrect votes, abstentions and correct votes, per rule and class.
        n_yes = np.tensordot(expected_yes, one_hot, 1) + pseudo_counts
        n_no = np.tensordot(counts - expected_yes, one_hot, 1)[:, ::-1] + pseudo_counts
        incorrect, _, correct = (n_yes + n_no).T
        if specialists:
            n_yes = n_no = n_yes + n_no
        else:
            prior = float((expected_yes.sum() + 1) / (counts.sum() + 2))
        previous = evidence
        evidence = np.log(n_yes / n_yes.sum() / (n_no / n_no.sum())[:, ::-1])
        if abs(evidence - previous).max() < _TOLERANCE:
            break
    accuracies = dict(zip(votes, (correct / (correct + incorrect)).tolist()))
    return LabelModel(prior, accuracies, dict(zip(votes, evidence.tolist())))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
