"""Impute a sample's single missing count from its other four counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.reshape import stack
from cytolake.models.linear import (
    array_sql,
    cross_products,
    dot_product_sql,
    mean_and_scatter,
    round_coefficients,
)
from cytolake.schema import POPULATIONS, TIME
from cytolake.study import SPECIMEN_TYPES

HOLD_OUT_EVERY = 10
# Each specimen type's model uses the pooled data as a prior worth this many samples, which stabilizes rare types.
POOLED_WEIGHT = 20
RIDGE_PENALTY = 1e-3
# The last terms are the log counts. Time is clamped so that a typo cannot become a high-leverage point.
_TERMS = (
    "1",
    f"least(greatest(coalesce({TIME}, 0), -28), 28)",
    *(f"log_{name}" for name in POPULATIONS),
)


def impute_counts(samples: DataFrame) -> DataFrame:
    """Estimate the missing count of samples with one null count, and every count of the held-out complete samples.

    Each log count is regressed on the other four and the time, per specimen type. All regressions are
    fitted from a single aggregation. Complete samples whose id is divisible by ten are held out of
    training, so comparing their ``actual_count`` with the estimate measures the imputation error.
    """
    type_index = F.coalesce(
        F.array_position(F.array(*map(F.lit, SPECIMEN_TYPES)), F.col("sample_type")),
        F.lit(0),
    )
    features = samples.withColumn("kind", type_index).selectExpr(
        "*",
        *(f"coalesce(ln({name}), 0) as log_{name}" for name in POPULATIONS),
        f"{' + '.join(f'if({name} > 0, 0, 1)' for name in POPULATIONS)} as lacking",
        f"sample_id % {HOLD_OUT_EVERY} = 0 as held_out",
    )
    products = cross_products(
        features.filter("lacking = 0 and not held_out"), _TERMS, ["kind"]
    )

    targets = [f"{i}, '{name}', {name}" for i, name in enumerate(POPULATIONS)]
    to_impute = (
        features.filter("lacking = 1 or (lacking = 0 and held_out)")
        .select("*", stack(targets, "target", "population", "actual_count"))
        .filter("lacking = 0 or actual_count is null")
    )
    output_columns = ("sample_id", "population", "actual_count")
    if not products:
        return to_impute.selectExpr(*output_columns, "double(null) as estimated_count")
    pooled = sum(matrix for _, matrix in sorted(products.items()))
    prior = pooled * POOLED_WEIGHT / pooled[0, 0]
    weights = [
        _fit_regressions(products.get((i,), 0) + prior)
        for i in range(len(SPECIMEN_TYPES) + 1)
    ]
    estimate_sql = f"exp(least(greatest({dot_product_sql('weights', _TERMS)}, -700), 700)) as estimated_count"
    return to_impute.selectExpr(
        "*", f"{array_sql(weights)}[kind][target] as weights"
    ).selectExpr(*output_columns, estimate_sql)


def _fit_regressions(products: np.ndarray) -> np.ndarray:
    """Return, per population, the ridge regression weights of all terms for its log count. Its own weight is 0."""
    mean, scatter = mean_and_scatter(products)
    precision = np.linalg.inv(scatter + RIDGE_PENALTY * np.eye(len(mean)))
    # Row i of the precision matrix, divided by its diagonal entry, holds the negated slopes of term i on the rest.
    slopes = np.eye(len(mean)) - precision / np.diag(precision)[:, None]
    return round_coefficients(
        np.column_stack([mean - slopes @ mean, slopes])[-len(POPULATIONS) :]
    )
