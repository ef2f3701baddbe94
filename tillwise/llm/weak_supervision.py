"""Train a classifier from noisy labeling functions, without hand-labeled data (Ratner et al. 2016).

Input rows have ``votes``, an array with 1, -1 or 0 (abstain) per labeling function, ``features``, an array of
indices below ``FEATURE_BUCKETS``, and ``identity``, a row hash. Spark reduces them to vote pattern counts and
a bounded sample; the fitted model is applied as a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    exists,
    exp,
    lit,
    pmod,
)

from tillwise.functions.literals import typed_literal
from tillwise.operators.stored import checkpointed

FEATURE_BUCKETS = 1 << 13
# Prior reliability of a labeling function, and the prior's strength in pseudo-votes. A prior above 0.5 breaks
# the symmetry between the classes; it does not constrain the fitted reliabilities.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 50
L2_PENALTY = 0.1
TRAINING_STEPS = 300


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and the reliability (class-balanced accuracy) of each labeling function.

    A labeling function that is independent of the true label has reliability 0.5 and no weight, whatever its bias.
    """

    prior: float
    reliabilities: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation (Dawid and Skene 1979) on distinct vote patterns and their counts."""
        model = cls(0.5, np.full(votes.shape[1], PRIOR_RELIABILITY))
        delta = 1.0
        while delta > 1e-6:
            positive = counts * model.posterior(votes)
            prior = (positive.sum() + PRIOR_VOTES / 2) / (counts.sum() + PRIOR_VOTES)
            positive, negative = positive / (2 * prior), (counts - positive) / (
                2 * (1 - prior)
            )
            correct = (
                positive @ (votes > 0)
                + negative @ (votes < 0)
                + PRIOR_VOTES * PRIOR_RELIABILITY
            )
            reliabilities = correct / (
                (positive + negative) @ (votes != 0) + PRIOR_VOTES
            )
            delta = max(
                abs(prior - model.prior),
                np.abs(reliabilities - model.reliabilities).max(),
            )
            model = cls(prior, reliabilities)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability given the votes, assuming independent labeling errors."""
        odds = (
            self.prior
            / (1 - self.prior)
            * np.exp(votes @ np.log(self.reliabilities / (1 - self.reliabilities)))
        )
        return odds / (1 + odds)


@dataclass(frozen=True)
class WeakClassifier:
    """A label model for the votes and a logistic regression over the features."""

    labelers: LabelModel
    weights: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, n_labelers: int, max_samples: int) -> WeakClassifier:
        """Fit the label model on all rows, then train on its soft labels for at most ``max_samples`` rows.

        The sample is deterministic and stratified evenly by vote pattern, so rare patterns are represented.
        """
        voted_df = df.where(exists("votes", lambda vote: vote != 0))
        # There are at most 3 ** n_labelers patterns.
        pattern_counts = checkpointed(voted_df.groupBy("votes").count())
        patterns = sorted(pattern_counts.collect())
        votes = np.array([row.votes for row in patterns]).reshape(-1, n_labelers)
        label_model = LabelModel.fit(
            votes, np.array([row["count"] for row in patterns])
        )

        quota = max_samples // max(len(patterns), 1) + 1
        bucketed_df = voted_df.join(broadcast(pattern_counts), "votes").withColumn(
            "draw", pmod("identity", "count")
        )
        examples = (
            bucketed_df.where(col("draw") < quota)
            .groupBy("votes", "features")
            .agg(F.min("draw").alias("draw"))
        )
        sample = (
            examples.orderBy("draw", "votes", "features").limit(max_samples).collect()
        )
        weights = np.zeros(FEATURE_BUCKETS)
        if sample:
            targets = label_model.posterior(np.array([row.votes for row in sample]))
            weights = _fit_logistic_regression(
                np.array([row.features for row in sample]), targets
            )
        return cls(label_model, weights.round(4).tolist())

    def probability(self, features: Column | str) -> Column:
        weights = typed_literal(list(self.weights), "array<double>")
        return 1 / (
            1
            + exp(
                -aggregate(
                    features, lit(0.0), lambda acc, feature: acc + weights[feature]
                )
            )
        )


def hashed_features(*values: Column) -> Column:
    """Hash each value to a feature index, salted with its argument position."""
    return array(
        *(
            pmod(F.hash(lit(index), value), lit(FEATURE_BUCKETS))
            for index, value in enumerate(values)
        )
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights to soft targets with AdaGrad on the L2-regularised cross-entropy."""
    weights = np.zeros(FEATURE_BUCKETS)
    grad_sq_sum = np.ones(FEATURE_BUCKETS)
    for _ in range(TRAINING_STEPS):
        errors = targets - 1 / (1 + np.exp(-weights[features].sum(axis=1)))
        gradient = np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1]), FEATURE_BUCKETS
        )
        gradient -= L2_PENALTY * weights
        grad_sq_sum += gradient**2
        weights += 0.2 * gradient / np.sqrt(grad_sq_sum)
    return weights
