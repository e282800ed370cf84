"""PCA of the samples' centered log-ratios (CLR), which are invariant to the total cell count."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cytolake.models.linear import array_sql, cross_products, mean_and_scatter
from cytolake.schema import DOUBLE, POPULATIONS, STRING, build_schema
from cytolake.session import create_small_dataframe

LOG_RATIOS = tuple(f"ratio_{name}" for name in POPULATIONS)
_AXES_SCHEMA = build_schema(
    component=STRING, variance_fraction=DOUBLE, **dict.fromkeys(POPULATIONS, DOUBLE)
)


def with_log_ratios(samples: DataFrame) -> DataFrame:
    """Keep the samples whose counts are all positive and add ``LOG_RATIOS``, the log counts minus their mean."""
    positive_samples = samples.filter(
        " and ".join(f"{name} > 0" for name in POPULATIONS)
    )
    log_counts = positive_samples.selectExpr(
        "*", *(f"ln({name}) as log_{name}" for name in POPULATIONS)
    )
    mean_log_sql = (
        f"({' + '.join(f'log_{name}' for name in POPULATIONS)}) / {len(POPULATIONS)}"
    )
    return log_counts.selectExpr(
        *samples.columns,
        *(f"log_{name} - {mean_log_sql} as ratio_{name}" for name in POPULATIONS),
    )


def fit_pca(samples: DataFrame, n_components: int = 2) -> tuple[DataFrame, DataFrame]:
    """Return the scores ``pc1``, ``pc2``, ... of every sample with positive counts, and the principal axes.

    Each axis is oriented so that its largest-magnitude entry is positive. If there are no more samples
    than components, no axes are returned and the scores are null.
    """
    component_names = [f"pc{i}" for i in range(1, n_components + 1)]
    profiles = with_log_ratios(samples)
    products = cross_products(profiles, ["1", *LOG_RATIOS]).get(())
    if products is None or products[0, 0] <= n_components:
        null_scores = profiles.selectExpr(
            "sample_id", *(f"double(null) as {name}" for name in component_names)
        )
        return null_scores, create_small_dataframe(
            samples.sparkSession, [], _AXES_SCHEMA
        )

    mean, scatter = mean_and_scatter(products)
    variances, eigenvectors = np.linalg.eigh(scatter)
    variances, total_variance = (
        np.maximum(variances[::-1], 0),
        np.maximum(variances, 0).sum(),
    )
    score_exprs, axes = [], []
    for name, variance, eigenvector in zip(
        component_names, variances, eigenvectors.T[::-1]
    ):
        axis = eigenvector * np.sign(eigenvector[np.argmax(np.abs(eigenvector))])
        terms = (
            f"({column} - {array_sql(m)}) * {array_sql(a)}"
            for column, m, a in zip(LOG_RATIOS, mean, axis)
        )
        score_exprs.append(f"{' + '.join(terms)} as {name}")
        axes.append(
            (name, variance / total_variance if total_variance else None, *axis)
        )
    return profiles.selectExpr("sample_id", *score_exprs), create_small_dataframe(
        samples.sparkSession, axes, _AXES_SCHEMA
    )
