"""Statistics computed from sums that can be merged across partitions and batches."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_sum_of_squares(n: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return ``n`` times the sum of squared deviations. Avoiding division keeps integer inputs exact."""
    return F.greatest(n * sum_of_squares - total * total, F.lit(0.0))


def sample_std(n: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return the sample standard deviation (divisor ``n - 1``), or null for fewer than two values."""
    return F.when(
        n > 1, F.sqrt(scaled_sum_of_squares(n, total, sum_of_squares) / (n * (n - 1.0)))
    )


def two_sided_p(z_score: Column) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution.

    Spark SQL has no error function, so this calls the one in Commons Math, which ships with Spark.
    Results below 1e-300 are returned as 0 because doubles lose precision near underflow.
    """
    erfc = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.abs(z_score) / math.sqrt(2),
    )
    p_value = erfc.cast("double")
    return F.when(p_value < 1e-300, 0.0).otherwise(p_value)
