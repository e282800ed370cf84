"""Logistic regression using Newton's method, with one Spark aggregation per iteration.

MLlib runs a separate sequence of jobs per model and doesn't report when the maximum likelihood estimate
(MLE) doesn't exist. Here all cross-validation models share each pass over the data, and separation and
collinearity are detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cytolake.models.linear import (
    ConvergenceError,
    array_sql,
    cross_products,
    dot_product_sql,
    is_singular,
)

MAX_PASSES = 50
# Clip the log-odds here: beyond it a row's weight is negligible and the exponentials would overflow.
MAX_MARGIN = 600


@dataclass(frozen=True)
class LogisticFit:
    """Fitted coefficients (intercept first) and the information matrix evaluated at them."""

    coefficients: np.ndarray
    information: np.ndarray
    n: int

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(np.linalg.inv(self.information)))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    training_filters: Sequence[str] = ("true",),
    *,
    ridge: float = 0.0,
    tolerance: float = 1e-8,
) -> list[LogisticFit | None]:
    """Regress the 0/1 ``label`` on an intercept and the SQL ``features``, which may reference the ``model`` index.

    Fits one model per SQL predicate in ``training_filters``. A result is ``None`` if its training rows
    lack either class or have no unique finite MLE. ``df`` is scanned once per iteration, so cache it.
    Raises ``ConvergenceError`` if any model has neither converged nor failed after ``MAX_PASSES``.
    """
    terms = ["1", *features]
    solvers = [_NewtonSearch(len(terms), ridge, tolerance) for _ in training_filters]
    membership_sql = (
        f"posexplode(array({', '.join(training_filters)})) as (model, trains)"
    )
    training_df = df.selectExpr("*", membership_sql).filter("trains")
    for _ in range(MAX_PASSES):
        products = _weighted_cross_products(
            training_df, terms, np.array([solver.trial for solver in solvers])
        )
        for model_index, solver in enumerate(solvers):
            if not solver.ended:
                solver.advance(products.get((model_index,)))
        if all(solver.ended for solver in solvers):
            return [solver.fit for solver in solvers]
    raise ConvergenceError(f"the logistic fit is unfinished after {MAX_PASSES} passes")


def _weighted_cross_products(
    training_df: DataFrame, terms: Sequence[str], trial_coefficients: np.ndarray
) -> dict[tuple, np.ndarray]:
    """Compute per-model cross products of the weighted terms, the Pearson residual and the square root of the loss.

    Each matrix holds the information matrix in ``[:-2, :-2]``, the gradient in ``[:-2, -2]`` and the loss in ``[-1, -1]``.
    """
    margin = f"least(greatest(sign * ({dot_product_sql('trial', terms)}), -{MAX_MARGIN}), {MAX_MARGIN})"
    scored = (
        training_df.selectExpr(
            "*",
            f"{array_sql(trial_coefficients)}[model] as trial",
            "2 * label - 1 as sign",
        )
        .selectExpr("*", f"exp(-{margin} / 2) as miss")
        .selectExpr("*", "1 / (miss + 1 / miss) as root_weight")
    )
    weighted_terms = [f"root_weight * ({term})" for term in terms]
    return cross_products(
        scored, [*weighted_terms, "sign * miss", "sqrt(log1p(miss * miss))"], ["model"]
    )


class _NewtonSearch:
    """Newton solver state for one model. A step that increases the loss is halved and retried."""

    def __init__(self, size: int, ridge: float, tolerance: float):
        self.penalty = np.diag([0.0] + [ridge] * (size - 1))
        self.tolerance = tolerance
        self.best = np.zeros(size)
        self.step = np.zeros(size)
        self.loss = np.inf
        self.n, self.term_sizes = 0, np.ones(size)
        self.ended = False
        self.fit: LogisticFit | None = None

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    def advance(self, products: np.ndarray | None) -> None:
        if products is None or (self.n == 0 and not self._start(products)):
            self.ended = True
            return
        trial = self.trial
        loss = products[-1, -1] + trial @ self.penalty @ trial / 2
        if loss > self.loss * (1 + 1e-9):
            self.step = self.step / 2
            return
        information = products[:-2, :-2] + self.penalty
        # A misclassified row adds at least ln 2 to the loss, so a smaller loss implies perfect separation.
        if is_singular(information) or (loss < np.log(2) and not self.penalty.any()):
            self.ended = True
            return
        stalled = loss > self.loss * (1 - 1e-12)
        prev_step_norm = np.abs(self.step * self.term_sizes).max()
        self.best, self.loss = trial, loss
        self.step = np.linalg.solve(
            information, products[:-2, -2] - self.penalty @ trial
        )
        step_norm = np.abs(self.step * self.term_sizes).max()
        if step_norm < self.tolerance * max(1, np.abs(trial * self.term_sizes).max()):
            self.ended, self.fit = True, LogisticFit(self.trial, information, self.n)
        elif stalled and step_norm > prev_step_norm / 2:
            # The loss has plateaued but the steps aren't shrinking, so the coefficients are diverging.
            self.ended = True

    def _start(self, products: np.ndarray) -> bool:
        """Initialise from the first pass, where every weight is 1/4, and return whether both classes are present."""
        self.n = round(4 * products[0, 0])
        self.term_sizes = np.sqrt(np.diag(products)[:-2] / products[0, 0])
        return abs(products[0, -2]) < self.n / 2
