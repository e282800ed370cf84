"""Specimen type classification from cell counts using linear discriminant analysis (LDA)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.models.linear import (
    SQRT_PERCENTAGES,
    array_sql,
    cross_products,
    dot_product_sql,
    mean_and_scatter,
    round_coefficients,
)
from cytolake.operators.frequencies import counts_to_percentages, filter_usable_samples
from cytolake.schema import POPULATIONS
from cytolake.study import SPECIMEN_TYPES

NUM_FOLDS = 5
# Added to the covariance diagonal so it stays invertible even with one training sample per type.
VARIANCE_FLOOR = 1e-4
_MODEL_TERMS = ("1", *POPULATIONS)


def predict_sample_types(
    samples: DataFrame, labels: Sequence[str] = SPECIMEN_TYPES
) -> DataFrame:
    """Return each usable sample's out-of-fold ``predicted_type``, with folds grouped by subject.

    Only samples whose type is in ``labels`` are used for training. A single aggregation by fold and
    type fits the models for all folds, and a second pass scores the samples.
    """
    feature_exprs = (
        f"{sqrt_sql} as {name}" for name, sqrt_sql in SQRT_PERCENTAGES.items()
    )
    features_df = counts_to_percentages(filter_usable_samples(samples)).selectExpr(
        "sample_id",
        "sample_type",
        f"pmod(subject_id, {NUM_FOLDS}) as fold",
        *feature_exprs,
    )
    products = cross_products(
        features_df.filter(F.col("sample_type").isin(*labels)),
        _MODEL_TERMS,
        ["fold", "sample_type"],
    )
    weights = [
        _fit_discriminants(products, labels, held_out=fold) for fold in range(NUM_FOLDS)
    ]
    scores_sql = ", ".join(
        dot_product_sql(f"weights[{i}]", _MODEL_TERMS) for i in range(len(labels))
    )
    with_weights = features_df.selectExpr("*", f"{array_sql(weights)}[fold] as weights")
    scored = with_weights.selectExpr("*", f"array({scores_sql}) as scores")
    best_index = F.expr(
        "int(array_position(scores, nullif(array_max(scores), double('-inf'))))"
    )
    predicted = F.try_element_at(F.array(*map(F.lit, labels)), best_index)
    return scored.select(
        "sample_id", "sample_type", "fold", predicted.alias("predicted_type")
    )


def _fit_discriminants(
    products: Mapping[tuple, np.ndarray], labels: Sequence[str], held_out: int
) -> np.ndarray:
    """Return each label's discriminant intercept and weights. Labels absent from the training folds score ``-inf``."""
    weights = np.zeros((len(labels), len(_MODEL_TERMS)))
    weights[:, 0] = -np.inf
    products_by_label: dict[str, np.ndarray] = {}
    for (fold, label), matrix in sorted(products.items()):
        if fold != held_out:
            products_by_label[label] = products_by_label.get(label, 0) + matrix
    if not products_by_label:
        return weights
    n = sum(matrix[0, 0] for matrix in products_by_label.values())
    covariance = (
        sum(mean_and_scatter(matrix)[1] for matrix in products_by_label.values()) / n
    )
    covariance += VARIANCE_FLOOR * np.eye(len(covariance))
    for label, matrix in products_by_label.items():
        mean = mean_and_scatter(matrix)[0]
        coefficients = np.linalg.solve(covariance, mean)
        weights[labels.index(label)] = [
            np.log(matrix[0, 0] / n) - mean @ coefficients / 2,
            *coefficients,
        ]
    return round_coefficients(weights)
