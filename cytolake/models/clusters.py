"""Cluster subjects into immune types with k-means on their baseline population percentages.

A single k-means run can converge to a poor local optimum. Several restarts therefore run in parallel on
all profiles, sharing one aggregation per iteration, and the best one is then iterated to convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cytolake.models.linear import ConvergenceError, array_sql
from cytolake.operators.frequencies import counts_to_percentages
from cytolake.schema import DOUBLE, LONG, POPULATIONS, build_schema
from cytolake.session import cached, create_small_dataframe
from cytolake.sources.scratch import stage

NUM_RESTARTS = 24
MAX_STEPS = 300
# The best run is selected once no run lowers its cost by more than this fraction in an iteration.
MIN_RELATIVE_IMPROVEMENT = 0.02
# The iteration has converged when at most this fraction of subjects would change cluster.
CONVERGENCE_TOLERANCE = 0.005

_CLUSTERS_SCHEMA = build_schema(
    cluster_no=LONG, size=LONG, **dict.fromkeys(POPULATIONS, DOUBLE)
)

# A batch of points, stored as one array per column.
Batch = dict[str, np.ndarray]


def cluster_profiles(
    baselines: DataFrame, k: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return each subject's cluster and distance to its mean, and each cluster's size and mean percentages.

    Clusters are numbered from 1 in order of their lowest subject id. There are fewer than ``k`` only if
    there are fewer than ``k`` distinct profiles.
    """
    spark = baselines.sparkSession
    profiles = stage(
        counts_to_percentages(baselines.select("subject_id", "sample_id", *POPULATIONS))
    )
    distinct_profiles = profiles.groupBy(*POPULATIONS).agg(
        F.count("*").alias("weight"), F.min("subject_id").alias("first_id")
    )
    with cached(distinct_profiles) as points:
        centroids, clusters = _run_lloyd(points, _init_centroids(points, k, seed))
    if not clusters:
        empty_assignments = profiles.selectExpr(
            "subject_id", "sample_id", "0L as cluster_no", "0D as distance"
        )
        return empty_assignments, create_small_dataframe(spark, [], _CLUSTERS_SCHEMA)

    labels = np.argsort(np.argsort([cluster.first_id for cluster in clusters])) + 1
    # Round because the last digits of a mean depend on the order of a distributed sum.
    means = np.round([cluster.mean for cluster in clusters], 12)
    assignments = profiles.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} as cluster"
    ).selectExpr(
        "subject_id",
        "sample_id",
        f"bigint({array_sql(labels)}[cluster]) as cluster_no",
        f"sqrt({_squared_distance_sql(f'{array_sql(means)}[cluster]')}) as distance",
    )
    cluster_rows = [
        (int(label), cluster.size, *mean)
        for label, cluster, mean in zip(labels, clusters, means)
    ]
    return assignments, create_small_dataframe(
        spark, sorted(cluster_rows), _CLUSTERS_SCHEMA
    )


def _run_lloyd(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm. Return the centroids and the clusters formed by assigning each point to the nearest one."""
    if len(centroids) == 0:
        return centroids, []
    clusters = _assign_clusters(points, centroids, centroids)
    for _ in range(MAX_STEPS):
        means = np.array([cluster.mean for cluster in clusters])
        all_non_empty = len(means) == len(centroids)
        while len(means) < len(centroids):
            farthest = points.orderBy(
                F.expr(f"array_min({_squared_distances_array_sql(means)})").desc(),
                "first_id",
            ).first()
            means = np.vstack([means, farthest[: len(POPULATIONS)]])
        next_clusters = _assign_clusters(points, means, centroids)
        if all_non_empty and sum(
            cluster.moved for cluster in next_clusters
        ) <= CONVERGENCE_TOLERANCE * sum(cluster.size for cluster in next_clusters):
            return centroids, clusters
        centroids, clusters = means, next_clusters
    raise ConvergenceError(f"the clusters are unsettled after {MAX_STEPS} steps")


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> list[Row]:
    """Return the non-empty clusters in order, with their size, lowest subject id, mean and number of reassigned members."""
    assigned = points.selectExpr(
        "*",
        f"{_nearest_centroid_sql(centroids)} as cluster",
        f"{_nearest_centroid_sql(previous_centroids)} as previous",
    )
    mean_sql = ", ".join(f"sum({name} * weight) / sum(weight)" for name in POPULATIONS)
    clusters = assigned.groupBy("cluster").agg(
        F.sum("weight").alias("size"),
        F.min("first_id").alias("first_id"),
        F.expr(f"array({mean_sql})").alias("mean"),
        F.expr("sum(if(cluster = previous, 0, weight))").alias("moved"),
    )
    return sorted(clusters.collect())


def _init_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Iterate all runs until their costs plateau, then return the centroids of the lowest-cost run."""
    run_centroids = _kmeans_plus_plus(points, k, seed)
    costs = np.full(NUM_RESTARTS, np.inf)
    if run_centroids.size == 0:
        return run_centroids[0]

    def compute_partial_sums(
        run: int, batch: Batch, squared_distances: np.ndarray
    ) -> Iterator[tuple]:
        nearest = squared_distances.argmin(0)
        weight = batch["weight"]
        terms = (1, squared_distances.min(0), *(batch[name] for name in POPULATIONS))
        totals = np.array([np.bincount(nearest, weight * term) for term in terms])
        return ((cluster, *totals[:, cluster]) for cluster in np.flatnonzero(totals[0]))

    mean_exprs = [F.sum(name) / F.sum("weight") for name in POPULATIONS]
    for _ in range(MAX_STEPS):
        previous_costs = costs
        costs = np.zeros(NUM_RESTARTS)
        clusters = _summarize_per_run(
            points,
            run_centroids,
            compute_partial_sums,
            "cluster long, weight double, cost double",
        ).groupBy("run", "cluster")
        for run, cluster, cost, *mean in clusters.agg(
            F.sum("cost"), *mean_exprs
        ).collect():
            costs[run] += cost
            run_centroids[run, cluster] = _round_significant(mean)
        if (costs >= previous_costs * (1 - MIN_RELATIVE_IMPROVEMENT)).all():
            return run_centroids[np.argmin(_round_significant(costs))]
    raise ConvergenceError(f"the k-means runs still improve after {MAX_STEPS} steps")


def _kmeans_plus_plus(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Select up to ``k`` distinct initial centroids for each run with k-means++.

    Points are sampled in proportion to weight times squared distance: each gets an exponentially
    distributed waiting time with that rate, and the one with the shortest time is selected.
    """

    def sample_candidates(
        run: int, batch: Batch, squared_distances: np.ndarray
    ) -> Iterator[tuple]:
        rate = batch["weight"] * (
            squared_distances.min(0) if len(squared_distances) else 1
        )
        wait_time = np.divide(
            batch[f"wait_{run}"], rate, out=np.full(len(rate), np.inf), where=rate > 0
        )
        for row in np.flatnonzero((wait_time == wait_time.min()) & (rate > 0)):
            yield wait_time[row], *(
                batch[name][row] for name in ("first_id", *POPULATIONS)
            )

    run_centroids = np.empty((NUM_RESTARTS, 0, len(POPULATIONS)))
    min_wait_point = F.min_by(F.array(*POPULATIONS), F.struct("wait", "first_id"))
    for centroid_idx in range(k):
        uniform_sql = f"(shiftrightunsigned(xxhash64({seed}, {{}}, {centroid_idx}, first_id), 11) + 1) / {2**53}"
        points_with_waits = points.selectExpr(
            "*",
            *(
                f"-ln({uniform_sql.format(run)}) as wait_{run}"
                for run in range(NUM_RESTARTS)
            ),
        )
        candidates = _summarize_per_run(
            points_with_waits,
            run_centroids,
            sample_candidates,
            "wait double, first_id long",
        )
        sampled = sorted(candidates.groupBy("run").agg(min_wait_point).collect())
        if len(sampled) < NUM_RESTARTS:
            break
        run_centroids = np.concatenate(
            [run_centroids, np.array([[point] for _, point in sampled])], axis=1
        )
    return run_centroids


def _summarize_per_run(
    points: DataFrame,
    run_centroids: np.ndarray,
    summary: Callable[[int, Batch, np.ndarray], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Pre-aggregate each batch of points per run by calling ``summary``.

    ``summary`` receives the squared distances, with one row per centroid of the run and one column per
    point. The output schema is ``run``, then ``columns``, then the populations.
    """

    def summarize_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            batch, rows = {name: values.to_numpy() for name, values in pdf.items()}, []
            for run, centroids in enumerate(run_centroids):
                squared_distances = sum(
                    (batch[name] - centroids[:, [i]]) ** 2
                    for i, name in enumerate(POPULATIONS)
                )
                rows += [(run, *row) for row in summary(run, batch, squared_distances)]
            if rows:
                yield pd.DataFrame(rows)

    return points.mapInPandas(
        summarize_partition,
        ", ".join(["run long", columns, *(f"{name} double" for name in POPULATIONS)]),
    )


def _round_significant(values: Iterable[float]) -> list[float]:
    """Round to 8 significant digits, since the last digits vary with the order of a distributed sum."""
    return [float(f"{value:.8g}") for value in values]


def _squared_distance_sql(centroid_sql: str) -> str:
    return " + ".join(
        f"pow({name} - {centroid_sql}[{i}], 2)" for i, name in enumerate(POPULATIONS)
    )


def _squared_distances_array_sql(centroids: np.ndarray) -> str:
    squared_distances = (
        " + ".join(
            f"pow({name} - {array_sql(x)}, 2)" for name, x in zip(POPULATIONS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(squared_distances)})"


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    """Return SQL for the index of the nearest centroid, breaking ties by lowest index."""
    squared_distances = _squared_distances_array_sql(centroids)
    return (
        f"int(array_position({squared_distances}, array_min({squared_distances}))) - 1"
    )
