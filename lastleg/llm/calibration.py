"""Probability calibration for classifier margins."""

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Calibration(NamedTuple):
    """A logistic model that maps one or more scores per example to a probability."""

    slopes: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, labels: np.ndarray, *scores: np.ndarray) -> "Calibration":
        """Fit by Platt scaling (1999). Smoothed targets keep the coefficients finite when the classes are separable."""
        num_positives = np.count_nonzero(labels)
        num_negatives = np.count_nonzero(~labels)
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        inputs, coefs = np.column_stack([*scores, np.ones(len(labels))]), np.zeros(
            len(scores) + 1
        )

        def log_loss(candidate: np.ndarray) -> float:
            logits = inputs @ candidate
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        for _ in range(50):
            probs = sigmoid(inputs @ coefs)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(
                len(coefs)
            )
            newton_step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            coefs = min(
                (
                    coefs + newton_step * step_size
                    for step_size in (1, 0.25, 0.05, 0.01, 0)
                ),
                key=log_loss,
            )
        return cls(tuple(coefs[:-1].tolist()), float(coefs[-1]))

    def __call__(self, *scores: np.ndarray) -> np.ndarray:
        return sigmoid(np.dot(self.slopes, scores) + self.intercept)
