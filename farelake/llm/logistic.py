"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LogisticClassifier:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> LogisticClassifier:
        """Minimize the L2-regularized log loss with damped Newton steps. Targets may be soft labels in [0, 1].

        The bias is also lightly regularized, so that single-class or empty input still gives finite coefficients.
        """
        design = np.column_stack([features, np.ones(len(features))])
        ridge = np.append(np.full(features.shape[1], penalty), 1e-3)

        def compute_loss(coefs: np.ndarray) -> float:
            log_odds = design @ coefs
            return (
                np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
                + ridge @ coefs**2 / 2
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            probabilities = sigmoid(design @ coefs)
            gradient = design.T @ (probabilities - targets) + ridge * coefs
            weighted_design = (
                design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(ridge), gradient
            )
            if gradient @ step < 1e-4:
                break
            current_loss = compute_loss(coefs)
            while compute_loss(coefs - step) > current_loss:
                step /= 2
            coefs -= step
        return cls(coefs[:-1], float(coefs[-1]))

    @classmethod
    def calibration(
        cls, log_odds: np.ndarray, labels: np.ndarray
    ) -> LogisticClassifier:
        """Fit Platt scaling on one or more score columns. Smoothed targets avoid overconfidence on small samples."""
        n_positive = labels.sum()
        targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
            len(labels) - n_positive + 2
        )
        return cls.fit(log_odds, targets, penalty=0.1)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds, summing each row separately so that its result does not depend on the batch."""
        return (features * self.weights).sum(axis=1) + self.bias
