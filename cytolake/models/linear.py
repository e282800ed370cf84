"""Linear model helpers: aggregate DataFrames into cross-product matrices and build SQL for linear scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.schema import POPULATIONS

# SQL for the square root of each percentage. Unlike a log transform, it is defined for zero counts.
SQRT_PERCENTAGES = {
    name: f"sqrt(least(greatest({name}, 0), 100))" for name in POPULATIONS
}


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm reaches its iteration limit without converging."""


def cross_products(
    df: DataFrame, terms: Sequence[str], keys: Sequence[str] = ()
) -> dict[tuple, np.ndarray]:
    """Compute the cross-product (Gram) matrix of the SQL ``terms``, grouped by ``keys``, in one pass.

    ``keys`` must have a small, fixed cardinality, such as a fold number. Empty groups are omitted.
    """
    upper_indices = np.triu_indices(len(terms))
    terms_df = df.selectExpr(
        *keys, *(f"double({term}) as term_{i}" for i, term in enumerate(terms))
    )
    sums_sql = ", ".join(f"sum(term_{i} * term_{j})" for i, j in zip(*upper_indices))
    matrices = {}
    for *key, products in (
        terms_df.groupBy(*keys)
        .agg(F.expr(f"array({sums_sql})").alias("products"))
        .collect()
    ):
        if products[0] is not None:
            matrix = np.zeros((len(terms), len(terms)))
            matrix[upper_indices] = matrix.T[upper_indices] = products
            matrices[tuple(key)] = matrix
    return matrices


def mean_and_scatter(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given cross products whose first term is the constant 1, return the other terms' means and scatter matrix."""
    mean = products[0, 1:] / products[0, 0]
    return mean, products[1:, 1:] - products[0, 0] * np.outer(mean, mean)


def is_singular(products: np.ndarray) -> bool:
    """Return whether the terms of a cross-product matrix are linearly dependent, regardless of their scale."""
    scale = np.sqrt(np.diag(products))
    return (
        not scale.all()
        or np.linalg.eigvalsh(products / np.outer(scale, scale))[0] < 1e-12
    )


def round_coefficients(coefficients: ArrayLike) -> np.ndarray:
    """Round off the last digits, which vary with the order of a distributed sum, to keep scores reproducible."""
    return np.round(coefficients, 8)


def array_sql(numbers: ArrayLike) -> str:
    """Return SQL for a scalar, vector or matrix as a double or nested arrays of doubles, at full precision."""
    if np.ndim(numbers) == 0:
        return f"double('{float(numbers)!r}')"
    return f"array({', '.join(map(array_sql, numbers))})"


def dot_product_sql(weights: str, terms: Sequence[str]) -> str:
    """Return SQL for the dot product of the array ``weights`` and the ``terms``."""
    return " + ".join(f"{weights}[{i}] * ({term})" for i, term in enumerate(terms))
