"""Losses for positive values that are modelled on a log scale: mean counts, mean amounts and quantiles of amounts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
from pyspark.sql import Column

Values = TypeVar("Values", np.ndarray, Column)


class Loss(Protocol):
    """A loss as a function of the log of the prediction, which is called the mean.

    Attributes:
        growth: Raising the log mean by d multiplies the curvature by ``exp(growth * d)``.
        allows_zero: Whether an observation may be zero. None may be negative.
    """

    growth: int
    allows_zero: bool

    def derivatives(self, observed: Values, mean: Values) -> tuple[Values, Values]:
        """The gradient and the curvature."""

    def deviance(self, observed: np.ndarray, mean: np.ndarray) -> np.ndarray:
        """Twice the loss in excess of that of a perfect prediction."""


class Likelihood(Loss, Protocol):
    """A negative log-likelihood. It and its derivatives are computed on arrays and on columns alike."""

    def objective(self, observed: Values, mean: Values, log_mean: Values) -> Values:
        """The loss up to a constant."""


class Poisson:
    """The loss for counts."""

    growth = 1
    allows_zero = True

    def objective(self, observed: Values, mean: Values, log_mean: Values) -> Values:
        return mean - observed * log_mean

    def derivatives(self, observed: Values, mean: Values) -> tuple[Values, Values]:
        return mean - observed, mean

    def deviance(self, observed: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return 2 * (
            observed * np.log(np.where(observed > 0, observed / mean, 1))
            - observed
            + mean
        )


class Gamma:
    """The loss for amounts whose spread grows in proportion to their mean."""

    growth = -1
    allows_zero = False

    def objective(self, observed: Values, mean: Values, log_mean: Values) -> Values:
        return observed / mean + log_mean

    def derivatives(self, observed: Values, mean: Values) -> tuple[Values, Values]:
        return 1 - observed / mean, observed / mean

    def deviance(self, observed: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return 2 * (np.log(mean / observed) + observed / mean - 1)


@dataclass(frozen=True)
class Pinball:
    """The loss that is least at the quantile ``level`` of an amount (Koenker and Bassett, 1978).

    It has no curvature of its own. The density at that quantile takes its place, as if the log amount were
    logistic with a scale of one half.
    """

    level: float
    growth = 0
    allows_zero = False

    def derivatives(
        self, observed: np.ndarray, mean: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (observed < mean) - self.level, np.full(
            len(mean), 2 * self.level * (1 - self.level)
        )

    def deviance(self, observed: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return 2 * np.log(observed / mean) * (self.level - (observed < mean))


POISSON: Likelihood = Poisson()
GAMMA: Likelihood = Gamma()
