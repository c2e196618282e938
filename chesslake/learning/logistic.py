"""Logistic regression for a small number of features, fitted with Newton's method.

Each iteration runs one aggregation over pre-aggregated counts and solves a small linear system.
Unlike a quasi-Newton solver, it reaches the exact optimum in a few passes regardless of feature
scaling.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.scratch import materialize

_MAX_STEPS = 60
# Tolerance on the predicted gain per row. Convergence is quadratic, so the error left is negligible.
_NEGLIGIBLE_GAIN = 1e-13


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic model over feature columns. The first coefficient is the intercept."""

    features: Sequence[str]
    coefficients: Sequence[float]

    def log_odds(self) -> Column:
        """Return the linear predictor."""
        terms = zip(self.coefficients, ["1", *self.features], strict=True)
        return F.expr(
            " + ".join(f"{float(coef)!r}D * {feature}" for coef, feature in terms)
        )

    def probability(self) -> Column:
        """Return the predicted probability of the event."""
        return 1 / (1 + F.exp(-self.log_odds()))


def _compute_derivatives(
    counts_df: DataFrame, model: LogisticModel
) -> tuple[float, np.ndarray, np.ndarray, float]:
    """Return the log-likelihood, its gradient, its negative Hessian and the row count."""
    terms = ["1", *model.features]
    sum_exprs = [
        "hits * score - trials * (greatest(score, 0) + log1p(exp(-abs(score))))",
        "trials",
        *(f"(hits - trials * chance) * {term}" for term in terms),
        *(
            f"variance * {term_i} * {term_j}"
            for term_i, term_j in itertools.product(terms, repeat=2)
        ),
    ]
    log_likelihood, num_rows, *derivatives = (
        counts_df.withColumn("score", model.log_odds())
        .selectExpr("*", "1 / (1 + exp(-score)) AS chance")
        .selectExpr("*", "trials * chance / (1 + exp(score)) AS variance")
        .selectExpr(*(f"coalesce(sum({expr}), 0D)" for expr in sum_exprs))
        .first()
    )
    dim = len(terms)
    return (
        log_likelihood,
        np.array(derivatives[:dim]),
        np.reshape(derivatives[dim:], (dim, dim)),
        num_rows,
    )


def _newton_step(gradient: np.ndarray, neg_hessian: np.ndarray) -> np.ndarray:
    # Least squares on the rescaled system also handles constant and collinear features.
    scale = np.sqrt(np.diag(neg_hessian))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(neg_hessian / np.outer(scale, scale), gradient / scale, 1e-12)[
            0
        ]
        / scale
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], event: Column, ridge: float = 0.0
) -> LogisticModel:
    """Maximise the log-likelihood of ``event`` minus the L2 penalty ``ridge * ||w||^2 / 2``.

    Perfectly separable data has no unpenalised maximum, so the fit stops once the probabilities
    are close to 0 or 1. Raises ``ArithmeticError`` if it neither converges nor reaches that point.
    """
    counts_df = materialize(
        df.groupBy(*features).agg(
            F.count("*").alias("trials"), F.count_if(event).alias("hits")
        )
    )
    coefficients = step = np.zeros(len(features) + 1)
    best_objective = -np.inf
    for _ in range(_MAX_STEPS):
        candidate = coefficients + step
        log_likelihood, gradient, neg_hessian, num_rows = _compute_derivatives(
            counts_df, LogisticModel(features, candidate)
        )
        objective = log_likelihood - ridge * (candidate @ candidate) / 2
        if not objective >= best_objective - _NEGLIGIBLE_GAIN * num_rows:
            step = step / 2
            continue
        coefficients = candidate
        best_objective = objective
        gradient -= ridge * candidate
        step = _newton_step(gradient, neg_hessian + ridge * np.eye(len(candidate)))
        if gradient @ step <= _NEGLIGIBLE_GAIN * num_rows:
            return LogisticModel(features, coefficients + step)
    raise ArithmeticError(
        f"the fit on {list(features)} did not converge in {_MAX_STEPS} steps"
    )
