"""Sparse multinomial logistic regression, trained with FTRL and calibrated by temperature scaling.

The update is FTRL-Proximal (McMahan et al., 2013), whose L1 term leaves most weights exactly zero.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from formlearn.operators.matrices import iter_slices


class Example(NamedTuple):
    """A training example: a sparse vector with distinct `features`, and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL-Proximal) optimiser.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. Training
    runs for at least `min_steps` batches and always in whole epochs, so it sees every example.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    batch_size: int = 32
    min_steps: int = 500

    def fit(
        self, examples: Sequence[Example], n_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the sorted features with a nonzero weight and their per-class weights."""
        all_features = np.unique(
            np.concatenate([example.features for example in examples])
        )
        linear_acc = np.zeros((len(all_features), n_classes), np.float32)
        grad_sq_sum = np.zeros_like(linear_acc)
        shuffled = np.random.default_rng(0).permutation(len(examples))
        sample_order = np.tile(
            shuffled, math.ceil(self.min_steps * self.batch_size / len(examples))
        )
        for batch_indices in (
            sample_order[span]
            for span in iter_slices(len(sample_order), self.batch_size)
        ):
            features, values, labels = zip(
                *(examples[index] for index in batch_indices)
            )
            batch_features, columns = np.unique(
                np.concatenate(features), return_inverse=True
            )
            rows = np.arange(len(batch_indices))
            inputs = np.zeros((len(batch_indices), len(batch_features)), np.float32)
            inputs[np.repeat(rows, list(map(len, features))), columns] = np.concatenate(
                values
            )

            active = np.searchsorted(all_features, batch_features)
            weights = self._weights(linear_acc[active], grad_sq_sum[active])
            errors = softmax(inputs @ weights)
            errors[rows, labels] -= 1
            gradient = inputs.T @ errors
            new_grad_sq_sum = grad_sq_sum[active] + gradient**2
            sigma = (
                np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[active])
            ) / self.alpha
            linear_acc[active] += gradient - sigma * weights
            grad_sq_sum[active] = new_grad_sq_sum
        weights = self._weights(linear_acc, grad_sq_sum)
        is_nonzero = weights.any(axis=1)
        return all_features[is_nonzero], weights[is_nonzero]

    def _weights(self, linear_acc: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear_acc) * np.maximum(
            np.abs(linear_acc) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature with the lowest log loss on a holdout set, or 1 if the set is empty.

    The targets are smoothed as in Platt scaling, since a perfectly classified holdout set would
    push the temperature to zero.
    """
    if len(labels) == 0:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing

    def log_loss(temperature: float) -> float:
        return -np.sum(targets * np.log(softmax(logits / temperature) + 1e-300))

    return float(min(np.geomspace(1 / 16, 16, 161), key=log_loss))
