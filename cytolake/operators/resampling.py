"""Bootstrap intervals and permutation tests whose cost doesn't grow with subjects times replicates.

Subjects with the same rounded value are interchangeable in a resample. Spark therefore aggregates them
into histograms in one pass, and the executors draw replicates from those histograms. Each group seeds
its own generator from its key, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from numpy.random import Generator
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.operators.comparisons import (
    build_percentage_response_histogram,
    build_response_histogram,
)
from cytolake.operators.tuning import get_shuffle_partitions

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CELLS_PER_BATCH = 2**20


def bootstrap_median_gaps(
    baselines: DataFrame,
    confidence: float = 0.95,
    replicates: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the responder minus non-responder median percentage per population, with a percentile interval."""
    tail_probability = (1 - confidence) / 2

    def compute_interval(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("value")
        values = histogram.value.to_numpy()
        cum_yes = histogram.yes.cumsum().to_numpy()
        cum_no = histogram.no.cumsum().to_numpy()
        if cum_yes[-1] == 0 or cum_no[-1] == 0:
            return pd.DataFrame()
        rng = np.random.default_rng(histogram.seed.iloc[0])
        gaps = _bootstrap_medians(
            values, cum_yes, replicates, rng
        ) - _bootstrap_medians(values, cum_no, replicates, rng)
        ci_low, ci_high = np.quantile(
            gaps, [tail_probability, 1 - tail_probability], method="inverted_cdf"
        )
        gap = _histogram_median(values, cum_yes) - _histogram_median(values, cum_no)
        return pd.DataFrame(
            [
                (
                    histogram.population.iloc[0],
                    cum_yes[-1],
                    cum_no[-1],
                    gap / 100,
                    ci_low / 100,
                    ci_high / 100,
                )
            ]
        )

    return (
        build_percentage_response_histogram(baselines)
        .withColumn("seed", _derive_seed(seed, "population"))
        .groupBy("population")
        .applyInPandas(
            compute_interval,
            "population string, n_yes long, n_no long, gap double, ci_low double, ci_high double",
        )
    )


def run_permutation_tests(
    changes: DataFrame,
    stratum_column: str = "project_id",
    shuffles: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the difference in mean ``change`` between response groups per population, with a permutation p-value.

    Responses are permuted within each value of ``stratum_column``. A permutation affects the statistic only
    through the responders' sum of changes, so each stratum samples a partial sum and Spark adds them up.
    """

    def compute_permuted_sums(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("value")
        values = histogram.value.to_numpy()
        weights = histogram.weight.to_numpy()
        n_yes = int(histogram.yes.sum())
        return pd.DataFrame(
            {
                "population": histogram.population.iloc[0],
                "shuffle": np.arange(shuffles),
                "n": weights.sum(),
                "n_yes": n_yes,
                "total": values @ weights,
                "observed": values @ histogram.yes.to_numpy(),
                "shuffled": _sample_sums_without_replacement(
                    values,
                    weights,
                    n_yes,
                    shuffles,
                    np.random.default_rng(histogram.seed.iloc[0]),
                ),
            }
        )

    partial_sums = (
        build_response_histogram(changes, [stratum_column, "population"], "change")
        .withColumn("seed", _derive_seed(seed, stratum_column, "population"))
        # The histograms are small but expensive to process, so their partitions must not be coalesced.
        .repartition(get_shuffle_partitions(changes), stratum_column, "population")
        .groupBy(stratum_column, "population")
        .applyInPandas(
            compute_permuted_sums,
            "population string, shuffle long, n long, n_yes long, total double, observed double, shuffled double",
        )
    )
    sums = partial_sums.groupBy("population", "shuffle").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "n_yes", "total", "observed", "shuffled")
        )
    )
    # The gap is (sum * n - total * n_yes) / (n_yes * n_no). Comparing numerators keeps ties exact.
    is_as_extreme = (
        "abs(shuffled * n - total * n_yes) >= abs(observed * n - total * n_yes)"
    )
    return (
        sums.where("n_yes > 0 and n_yes < n")
        .groupBy("population", "n_yes", F.expr("n - n_yes").alias("n_no"))
        .agg(
            F.expr(
                "max((observed * n - total * n_yes) / n_yes / (n - n_yes)) / 100"
            ).alias("gap"),
            F.expr(f"(count_if({is_as_extreme}) + 1) / (count(*) + 1)").alias(
                "p_value"
            ),
        )
    )


def _derive_seed(seed: int, *keys: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)


def _histogram_median(values: np.ndarray, cumulative_counts: np.ndarray) -> float:
    n = cumulative_counts[-1]
    return values[np.searchsorted(cumulative_counts, [(n + 1) // 2, n // 2 + 1])].mean()


def _bootstrap_medians(
    values: np.ndarray, cumulative_counts: np.ndarray, replicates: int, rng: Generator
) -> np.ndarray:
    """Draw the medians of ``replicates`` bootstrap resamples without materializing the resamples.

    A resample is n uniform variates mapped through the inverse CDF. Their k-th order statistic follows
    a beta distribution, and so does the spacing from it to the next one.
    """
    n = cumulative_counts[-1]
    k = (n + 1) // 2
    lower = rng.beta(k, n + 1 - k, replicates)
    upper = lower if n % 2 else lower + (1 - lower) * rng.beta(1, n - k, replicates)
    return values[
        np.searchsorted(
            cumulative_counts, np.clip(np.ceil([lower * n, upper * n]), 1, n)
        )
    ].mean(axis=0)


def _sample_sums_without_replacement(
    values: np.ndarray,
    weights: np.ndarray,
    sample_size: int,
    replicates: int,
    rng: Generator,
) -> np.ndarray:
    """Return ``replicates`` sums of ``sample_size`` values sampled without replacement from a histogram.

    Sampling is exact for any total weight. Each round selects every candidate with the same probability.
    If too few are selected, they are accepted and the rest are sampled again for the remaining slots; if
    too many, only the selected ones stay candidates. All candidates are treated alike, so all subsets are
    equally likely, and each round reduces the error in the sample size to about its square root.
    """

    def sample_batch(num_sums: int) -> np.ndarray:
        sums, pending = np.zeros(num_sums), np.arange(num_sums)
        candidates, remaining = np.tile(weights, (num_sums, 1)), np.full(
            num_sums, sample_size
        )
        while len(pending):
            selected = rng.binomial(
                candidates, (remaining / candidates.sum(axis=1))[:, None]
            )
            accepted = selected.sum(axis=1) <= remaining
            sums[pending] += accepted * np.einsum("sv,v->s", selected, values)
            remaining -= accepted * selected.sum(axis=1)
            candidates = np.where(accepted[:, None], candidates - selected, selected)
            pending, candidates, remaining = (
                array[remaining > 0] for array in (pending, candidates, remaining)
            )
        return sums

    batch_size = max(1, MAX_CELLS_PER_BATCH // len(values))
    return np.concatenate(
        [
            sample_batch(min(batch_size, replicates - offset))
            for offset in range(0, replicates, batch_size)
        ]
    )
