"""Linear mixed model with a time trend per response group and a random intercept per subject.

The model is fitted by maximum likelihood. Its sufficient statistics are within-subject sums and sums of
subject means, grouped by the number of samples per subject. Spark aggregates these in one pass, so
optimising the variance ratio requires no further scans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cytolake.models.linear import is_singular
from cytolake.operators.frequencies import (
    counts_to_percentages,
    unpivot_populations,
    filter_usable_samples,
)
from cytolake.schema import DOUBLE, LONG, POPULATIONS, STRING, TIME, build_schema
from cytolake.session import create_small_dataframe

_ESTIMATES = (
    "intercept",
    "time_slope",
    "responder_shift",
    "responder_slope",
    "subject_var",
    "residual_var",
)
_RESULT_SCHEMA = build_schema(
    population=STRING,
    sample_count=LONG,
    subject_count=LONG,
    **dict.fromkeys(_ESTIMATES, DOUBLE),
)
# Subject-to-residual variance ratios used to bracket the local maxima of the likelihood.
_VARIANCE_RATIO_GRID = np.concatenate([[0.0], np.logspace(-10, 16, 209)])


def fit_trends(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Fit each population's percentage over time for responders and non-responders.

    ``subjects`` must come from ``filter_assessed_subjects``. Populations whose likelihood has no
    unique finite maximum are omitted.
    """
    # Safe to collect: N samples in total allow at most sqrt(2N) distinct per-subject sample counts.
    sufficient_stats = _sums_by_series_length(samples, subjects).collect()
    rows = []
    for population in POPULATIONS:
        groups = sorted(row for row in sufficient_stats if row.population == population)
        if groups and (likelihood := _ProfileLikelihood(groups)).has_maximum():
            rows.append(
                (
                    population,
                    likelihood.sample_count,
                    likelihood.subject_count,
                    *likelihood.maximize(),
                )
            )
    return create_small_dataframe(samples.sparkSession, rows, _RESULT_SCHEMA)


def _sums_by_series_length(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sum within- and between-subject cross products of (1, time, share) by population, response and series length."""
    long_df = unpivot_populations(
        counts_to_percentages(filter_usable_samples(samples)).withColumnRenamed(
            TIME, "time"
        ),
        ["subject_id", "time"],
        "share",
    )
    subject_stats = long_df.groupBy("subject_id", "population").agg(
        F.count("*").alias("draws"),
        F.avg("time").alias("t"),
        F.avg("share").alias("y"),
        F.regr_sxx("share", "time").alias("tt"),
        F.regr_sxy("share", "time").alias("ty"),
        F.regr_syy("share", "time").alias("yy"),
    )
    between_sql = ", ".join(
        f"sum({a} * {b})" for a in ("1D", "t", "y") for b in ("1D", "t", "y")
    )
    return (
        subject_stats.join(subjects, "subject_id")
        .groupBy("population", "responded", "draws")
        .agg(
            F.expr(f"array({between_sql})").alias("between"),
            F.expr("array(0, 0, 0, 0, sum(tt), sum(ty), 0, sum(ty), sum(yy))").alias(
                "within"
            ),
        )
    )


class _ProfileLikelihood:
    """One population's likelihood as a function of the variance ratio, with all other parameters profiled out."""

    def __init__(self, groups: Sequence[Row]):
        self.draws = np.array([group.draws for group in groups], dtype=float)
        self.between = np.array(
            [self._widen(group.between, group.responded) for group in groups]
        )
        self.within = sum(
            self._widen(group.within, group.responded) for group in groups
        )
        self.subjects = self.between[:, 0, 0]
        self.subject_count, self.sample_count = int(self.subjects.sum()), int(
            self.subjects @ self.draws
        )

    @staticmethod
    def _widen(products: Sequence[float], responded: bool) -> np.ndarray:
        """Expand cross products of (1, time, share) to those of (1, time, responded, responded * time, share)."""
        transform = np.array(
            [[1, 0, 0], [0, 1, 0], [responded, 0, 0], [0, responded, 0], [0, 0, 1]],
            dtype=float,
        )
        return transform @ np.reshape(products, (3, 3)) @ transform.T

    def has_maximum(self) -> bool:
        """Return whether the four fixed effects are linearly independent and leave within-subject residual variance."""
        pooled = self._products(0.0)
        if is_singular(pooled[:4, :4]):
            return False
        slopes = np.linalg.lstsq(self.within[:4, :4], self.within[:4, 4], rcond=None)[0]
        within_rss = self.within[4, 4] - slopes @ self.within[:4, 4]
        return within_rss > 1e-12 * self.within[4, 4] + 1e-24 * pooled[4, 4]

    def maximize(self) -> list[float]:
        derivatives = [self._slope(ratio) for ratio in _VARIANCE_RATIO_GRID]
        brackets = [
            _VARIANCE_RATIO_GRID[i : i + 2]
            for i in range(len(derivatives) - 1)
            if derivatives[i] < 0 <= derivatives[i + 1]
        ]
        ratio = min(
            [0.0, *(self._bisect(*bracket) for bracket in brackets)], key=self._deviance
        )
        coefficients, rss = self._least_squares(ratio)
        residual_var = rss / self.sample_count
        return [*coefficients, ratio * residual_var, residual_var]

    def _weights(self, ratio: float) -> np.ndarray:
        """Return the weight of a subject's mean in each group, based on its sample count."""
        return self.draws / (1 + self.draws * ratio)

    def _products(self, ratio: float) -> np.ndarray:
        return self.within + np.tensordot(self._weights(ratio), self.between, axes=1)

    def _least_squares(self, ratio: float) -> tuple[np.ndarray, float]:
        products = self._products(ratio)
        scale = np.sqrt(np.diag(products)[:4])
        scaled = np.linalg.lstsq(
            products[:4, :4] / np.outer(scale, scale),
            products[:4, 4] / scale,
            rcond=None,
        )[0]
        return scaled / scale, products[4, 4] - scaled / scale @ products[:4, 4]

    def _deviance(self, ratio: float) -> float:
        """Return -2 times the log-likelihood, up to a constant."""
        return self.sample_count * np.log(
            self._least_squares(ratio)[1]
        ) + self.subjects @ np.log1p(self.draws * ratio)

    def _slope(self, ratio: float) -> float:
        """Return the derivative of ``_deviance``, whose root can be located far more precisely than a flat minimum."""
        coefficients, rss = self._least_squares(ratio)
        residual = np.append(-coefficients, 1)
        weights = self._weights(ratio)
        return self.subjects @ weights - self.sample_count / rss * weights**2 @ (
            self.between @ residual @ residual
        )

    def _bisect(self, low: float, high: float) -> float:
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if self._slope(middle) < 0 else (low, middle)
        return high
