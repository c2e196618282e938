"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on sparse vectors.

Hashed features far outnumber the examples, so a model that used them all would overfit. Features
are therefore selected by grafting (Perkins, Lacker and Theiler, 2003): add the features with a
statistically significant gradient, solve exactly for the active set, and repeat.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from chesslake.llm.batches import get_parent_indices

type Example = tuple[np.ndarray, np.ndarray, int]

_PASSES = 12
_FEATURES_ADDED_PER_PASS = 48
_L2_PENALTY = 0.1
# A feature is added if its chi-squared statistic exceeds the first threshold, and dropped if its
# largest effect on a score is below the second.
_MIN_EVIDENCE = 12.0
_MIN_EFFECT_SIZE = 0.3
_EVIDENCE_DAMPING = 0.03
_NEWTON_STEPS = 30
_EXAMPLES_PER_BLOCK = 256


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalModel:
    """One weight per feature, shared by all grades, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return the tail probabilities P(grade >= 1), P(grade >= 2), ... for each score."""
        return _sigmoid(scores[:, None] - self.thresholds)


class _Likelihood:
    """The cumulative logit likelihood, factored into binary logistic terms.

    P(grade) = sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)), so each
    example contributes one binary outcome per threshold adjacent to its grade, and each gap between
    thresholds adds a barrier term that keeps them ordered.
    """

    def __init__(self, labels: np.ndarray, num_grades: int) -> None:
        above = np.flatnonzero(labels > 0)
        below = np.flatnonzero(labels < num_grades - 1)
        self.example = np.append(above, below)
        self.threshold = np.append(labels[above] - 1, labels[below])
        self.answer = np.repeat([1.0, 0.0], [len(above), len(below)])
        self.in_gap = np.bincount(labels, minlength=num_grades)[1:-1] + _L2_PENALTY
        self.prior = np.arange(1.0 - num_grades, 0.0)

    def maximise(
        self, columns: np.ndarray, initial_params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Maximise the penalised likelihood with Newton's method.

        Returns the thresholds followed by the weights, and the probability of each binary outcome.
        """
        num_thresholds = len(self.prior)
        design = np.hstack(
            [
                -np.eye(num_thresholds, dtype=np.float32)[self.threshold],
                columns[self.example],
            ]
        )
        gap_matrix = np.diff(np.eye(num_thresholds, len(initial_params)), axis=0)
        prior = np.append(self.prior, np.zeros(columns.shape[1]))

        def loss(params: np.ndarray) -> float:
            if (gap_matrix @ params <= 0).any():
                return np.inf
            margins = (1 - 2 * self.answer) * (design @ params.astype(np.float32))
            barrier = self.in_gap @ np.log(-np.expm1(-gap_matrix @ params))
            penalty = _L2_PENALTY * np.square(params - prior).sum() / 2
            return np.logaddexp(0, margins).sum() - barrier + penalty

        params = initial_params
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ params.astype(np.float32))
            barrier_grad = 1 / np.expm1(gap_matrix @ params)
            gradient = design.T @ (probs - self.answer).astype(np.float32)
            gradient = (
                gradient
                - gap_matrix.T @ (self.in_gap * barrier_grad)
                + _L2_PENALTY * (params - prior)
            )
            weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
            hessian = (
                weighted_design.T @ weighted_design
                + (gap_matrix.T * self.in_gap * barrier_grad * (1 + barrier_grad))
                @ gap_matrix
            )
            step = np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(params)), gradient
            )
            if gradient @ step < 0.01:
                break
            current_loss = loss(params)
            while loss(params - step) > current_loss:
                step /= 2
            params = params - step
        return params, probs


class _SparseRows:
    """A sparse feature matrix, stored in row blocks to keep temporary arrays small."""

    def __init__(self, examples: Iterable[Example], num_features: int) -> None:
        self.grades, self.blocks = [], []
        for block in itertools.batched(examples, _EXAMPLES_PER_BLOCK):
            indices, values, grades = zip(*block)
            offsets = np.cumsum([0, *map(len, indices)])
            self.blocks.append(
                (len(self.grades), offsets, *map(np.concatenate, (indices, values)))
            )
            self.grades += grades
        self.shape = len(self.grades), num_features

    def _entries(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for first_row, offsets, indices, values in self.blocks:
            yield first_row + get_parent_indices(offsets), indices, values.astype(
                np.float32
            )

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return the dense columns for the given feature indices, which must be ascending."""
        dense = np.zeros((self.shape[0], len(features)), np.float32)
        for row_indices, col_indices, values in self._entries():
            mask = np.isin(col_indices, features)
            dense[row_indices[mask], np.searchsorted(features, col_indices[mask])] = (
                values[mask]
            )
        return dense

    def evidence(self, residuals: np.ndarray, variances: np.ndarray) -> np.ndarray:
        """Return each feature's score statistic: its squared gradient over the gradient variance."""
        gradient, variance = np.zeros((2, self.shape[1]))
        for row_indices, col_indices, values in self._entries():
            np.add.at(gradient, col_indices, residuals[row_indices] * values)
            np.add.at(variance, col_indices, variances[row_indices] * np.square(values))
        return np.square(gradient) / (variance + _EVIDENCE_DAMPING)


def fit_ordinal(
    examples: Iterable[Example], num_features: int, num_grades: int
) -> OrdinalModel:
    """Fit a model to examples of (distinct feature indices, their values, zero-based grade)."""
    rows = _SparseRows(examples, num_features)
    likelihood = _Likelihood(np.array(rows.grades, int), num_grades)
    weights = np.zeros(num_features)
    thresholds = likelihood.prior
    active = np.zeros(0, int)
    if not rows.grades:
        return OrdinalModel(weights, thresholds)

    for passes_left in reversed(range(_PASSES + 1)):
        columns = rows.columns(active)
        params, probs = likelihood.maximise(
            columns, np.append(thresholds, weights[active])
        )
        weights[:] = 0
        thresholds, weights[active] = np.split(params, [num_grades - 1])

        moments = probs - likelihood.answer, probs * (1 - probs)
        score_stats = rows.evidence(
            *(np.bincount(likelihood.example, moment) for moment in moments)
        )
        score_stats[active] = 0
        top_features = np.argsort(-score_stats, stable=True)[:_FEATURES_ADDED_PER_PASS]
        new_features = top_features[
            score_stats[top_features] > (_MIN_EVIDENCE if passes_left > 1 else np.inf)
        ]
        effect_sizes = np.abs(weights[active] * columns.max(axis=0))
        previous_active = active
        active = np.union1d(active[effect_sizes >= _MIN_EFFECT_SIZE], new_features)
        if np.array_equal(previous_active, active):
            break
    return OrdinalModel(weights, thresholds)
