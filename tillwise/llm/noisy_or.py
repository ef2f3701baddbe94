"""Multiple-instance logistic regression with a noisy-OR model (Viola, Platt and Zhang 2005).

A *bag* is positive if any of its *instances* is. Only bags are labelled. Each instance is independently positive
with probability ``sigmoid(logit)``, so the *hazards* ``softplus(logit)`` are additive within a bag, and the bag is
positive with probability ``1 - exp(-total hazard)``.

An instance's logit is the sum of its feature weights, a bias, and a weighted log of the bag size. The size term
stops large bags from being positive just because they have many instances. Feature weights are non-negative, so
evidence from one feature cannot be cancelled by another.

A single instance is enough to explain a positive bag, so a rare feature that usually co-occurs with a common one
would learn no weight. Training therefore applies instance-level dropout at each step and averages the parameters
over the final steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 400
AVERAGED_STEPS = 100
HIDDEN_SHARE = 0.12
LEARNING_RATE = 0.15
# L1 penalty, in log-likelihood per unit of weight. It drives most feature weights to zero.
WEIGHT_PENALTY = 0.5
# Decay rates for Adam's first and second moment estimates (Kingma and Ba 2015).
MOMENTUM, SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class Bags:
    """Instance counts per bag, with features stored as sparse ``(instance, feature)`` index pairs."""

    sizes: np.ndarray
    instance: np.ndarray
    feature: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The bag index of each instance."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def thinned(self, share: float, rng: np.random.Generator) -> Bags:
        """Return a copy with dropout applied: each instance loses all its features with probability ``share``."""
        keep_mask = (rng.random(self.sizes.sum()) >= share)[self.instance]
        return Bags(self.sizes, self.instance[keep_mask], self.feature[keep_mask])


@dataclass(frozen=True)
class NoisyOr:
    weights: np.ndarray
    bias: float
    size_weight: float

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, sample_weight: np.ndarray, features: int
    ) -> NoisyOr:
        """Deterministically maximise the penalised log-likelihood of the bag labels, weighted by ``sample_weight``."""
        bag_indices = bags.owners
        rng = np.random.default_rng(0)
        log_sizes = np.log(bags.sizes[bag_indices])
        params = np.concatenate([np.zeros(features), [-2, -1]])
        first_moment, second_moment, avg_params = np.zeros((3, len(params)))
        for step in range(1, STEPS + 1):
            masked_bags = bags.thinned(HIDDEN_SHARE, rng)
            hazards = cls(params[:-2], *params[-2:]).hazards(masked_bags)
            bag_hazards = np.clip(
                np.bincount(bag_indices, hazards, len(labels)), 1e-12, 50
            )
            logit_grads = (
                sample_weight * np.where(labels, 1 / np.expm1(bag_hazards), -1)
            )[bag_indices] * chance(hazards)
            # Warm up the penalty, since a rare feature has a small gradient until its instances score highly.
            penalty = WEIGHT_PENALTY * min(2 * step / STEPS, 1)
            weight_grads = (
                np.bincount(
                    masked_bags.feature, logit_grads[masked_bags.instance], features
                )
                - penalty
            )
            gradient = np.concatenate(
                [weight_grads, [logit_grads.sum(), (logit_grads * log_sizes).sum()]]
            )
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - SCALE_MEMORY) * (gradient**2 - second_moment)
            params += (
                LEARNING_RATE
                * first_moment
                / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-3)
            )
            params[:-2] = np.maximum(params[:-2], 0)
            if step > STEPS - AVERAGED_STEPS:
                avg_params += params / AVERAGED_STEPS
        return cls(avg_params[:-2], *avg_params[-2:])

    def hazards(self, bags: Bags) -> np.ndarray:
        """Return the hazard, ``softplus(logit)``, of each instance."""
        feature_scores = np.bincount(
            bags.instance, self.weights[bags.feature], bags.sizes.sum()
        )
        prior = self.bias + self.size_weight * np.log(np.maximum(bags.sizes, 1))
        return np.logaddexp(0, feature_scores + np.repeat(prior, bags.sizes))


def chance(hazard: np.ndarray) -> np.ndarray:
    """Convert an instance's hazard, or a bag's total hazard, to the probability that it is positive."""
    return -np.expm1(-hazard)
