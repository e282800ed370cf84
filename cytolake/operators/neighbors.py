"""Exact k-nearest-neighbor join and radius search for low-dimensional points.

A k-d tree built from a sample partitions the space into cells with roughly equal point counts,
regardless of local density. The join then takes two shuffles by cell. In the first, each query uses
its own cell to compute a radius guaranteed to contain k points, and is routed to every cell within
that radius. In the second, each cell runs a local search for its queries. No step compares all pairs.

In a radius search each query supplies its own radius, and the cost grows with the number of cells it overlaps.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.operators.joins import join_lookup
from cytolake.operators.tuning import get_shuffle_partitions
from cytolake.session import create_small_dataframe
from cytolake.sources.scratch import stage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 250_000
MAX_CELLS = 2**15
# A large radius shuffles one row per cell, so cells aren't split below this size just to fill partitions.
MIN_POINTS_PER_CELL = 1_024
# A radius query scans every point in each cell it overlaps, so cells are split down to about this size.
POINTS_PER_RADIUS_CELL = 16_384
SAMPLED_POINTS_PER_CELL = 32
LEAF_SIZE = 32
QUERY_BATCH_SIZE = 1_024
# Sized so that a batch of distances fits in the CPU cache.
PAIRS_AT_ONCE = 2**17
# Inflate radii slightly so floating-point rounding never excludes a point exactly on the boundary.
TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``k`` nearest points to each query by Euclidean distance over ``axes``, breaking ties by lowest id.

    ``queries`` need a unique ``query_id`` and ``points`` a unique ``point_id``; both are read more
    than once. Returns the queries with ``nearest``, a sorted array of (distance, point_id).

    Duplicate coordinates are handled first, since no split can separate them: identical queries are
    deduplicated, and only the ``k`` lowest ids of identical points are kept, as no others can be selected.
    """
    coords_col = F.array(*axes).alias("place")
    unique_queries = stage(queries.groupBy(*axes).agg(F.min("query_id").alias("asker")))
    # Spark plans a filtered row_number as a group limit, so tasks drop excess duplicates before the shuffle.
    duplicate_rank = F.row_number().over(Window.partitionBy(*axes).orderBy("point_id"))
    candidate_points = (
        points.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k)
        .select("point_id", coords_col)
    )

    tree, sampled_points, num_shards = _partition_space(
        unique_queries.select(*axes), points.select(*axes), cell_points
    )
    assign_cell_udf = F.pandas_udf(
        lambda coords: pd.Series(tree.leaf_of(_to_matrix(coords))), "bigint"
    )
    points_by_cell = candidate_points.withColumns(
        {
            "cell": assign_cell_udf("place"),
            "shard": F.pmod(F.hash("point_id"), num_shards),
        }
    )
    query_shard = F.pmod(F.hash("asker"), num_shards)
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))

    def route_queries(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty:
            return queries_pdf.assign(reach=0.0)
        coords = _to_matrix(queries_pdf.place)
        # Any k points bound the search radius. Fall back to the sample if this cell has too few points.
        reference_coords = (
            _to_matrix(points_pdf.place) if len(points_pdf) >= k else sampled_points
        )
        squared_radii = _LocalPointIndex(
            reference_coords, np.arange(len(reference_coords)), k
        ).sure_reach(coords)
        query_idx, cell_ids = tree.leaves_within(coords, squared_radii)
        return queries_pdf.iloc[query_idx].assign(
            cell=cell_ids, reach=squared_radii[query_idx]
        )

    def search_cell(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty or points_pdf.empty:
            return pd.DataFrame()
        point_index = _LocalPointIndex(
            _to_matrix(points_pdf.place), points_pdf.point_id.to_numpy(), k
        )
        batch_starts = range(0, len(queries_pdf), QUERY_BATCH_SIZE)
        return pd.concat(
            point_index.search(queries_pdf.iloc[start : start + QUERY_BATCH_SIZE])
            for start in batch_starts
        )

    routed_queries = (
        unique_queries.select(
            "asker",
            coords_col,
            assign_cell_udf(coords_col).alias("cell"),
            query_shard.alias("shard"),
        )
        .groupBy("cell", "shard")
        .cogroup(points_by_cell.groupBy("cell", "shard"))
        .applyInPandas(
            route_queries,
            "asker bigint, place array<double>, cell bigint, shard int, reach double",
        )
    )
    local_neighbors = (
        routed_queries.withColumnRenamed("shard", "lane")
        .withColumn("shard", all_shards)
        .groupBy("cell", "shard", "lane")
        .cogroup(
            points_by_cell.withColumn("lane", all_shards).groupBy(
                "cell", "shard", "lane"
            )
        )
        .applyInPandas(search_cell, "asker bigint, distance double, point_id bigint")
    )
    # A query gets at most k candidates from each cell it was routed to.
    top_k = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "point_id"))), 1, k
    )
    neighbors = stage(
        unique_queries.join(
            local_neighbors.groupBy("asker").agg(top_k.alias("nearest")), "asker"
        ).drop("asker")
    )
    return join_lookup(queries, neighbors, axes, spread_by="query_id")


def find_similar_subjects(
    profiles: DataFrame,
    axes: Sequence[str],
    k: int = 5,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``k`` nearest other subjects to each subject over ``axes``, ranked by distance."""
    queries = stage(profiles.select(F.col("subject_id").alias("query_id"), *axes))
    neighbors = find_nearest_neighbors(
        queries,
        queries.withColumnRenamed("query_id", "point_id"),
        axes,
        k + 1,
        cell_points,
    )
    explode_neighbors_sql = f"posexplode(slice(filter(nearest, other -> other.point_id != query_id), 1, {k})) as (index, other)"
    return neighbors.selectExpr("query_id", explode_neighbors_sql).selectExpr(
        "query_id as subject_id",
        "bigint(index + 1) as position",
        "other.point_id as neighbor_id",
        "other.distance",
    )


class RadiusSearch:
    """A reusable spatial index that partitions points with a unique ``point_id`` into cells once.

    A cell with more than ``cell_points`` points (e.g. duplicates that no split can separate) is sharded.
    Queries are hashed into buckets of about the same size, identified by the ``lane`` column. A task
    holds one point shard and one query bucket at a time.
    """

    def __init__(
        self, points: DataFrame, axes: Sequence[str], cell_points: int = POINTS_PER_CELL
    ):
        point_coords = points.select(*axes)
        tree, _, _ = _partition_space(
            point_coords.limit(0),
            point_coords,
            min(cell_points, POINTS_PER_RADIUS_CELL),
            MIN_POINTS_PER_CELL,
        )
        assign_cell_udf = F.pandas_udf(
            lambda coords: pd.Series(tree.leaf_of(_to_matrix(coords))), "bigint"
        )
        points_by_cell = stage(
            points.withColumn("cell", assign_cell_udf(F.array(*axes)))
        )
        shard_counts = points_by_cell.groupBy("cell").agg(
            F.ceil(F.count("*") / cell_points).alias("shards")
        )
        self.axes = list(axes)
        self.cells = tree
        self.cell_points = cell_points
        self.shards = F.broadcast(
            create_small_dataframe(
                points.sparkSession, shard_counts.collect(), shard_counts.schema
            )
        )
        self.points = points_by_cell.join(self.shards, "cell").withColumn(
            "shard", F.pmod(F.hash("point_id"), "shards")
        )

    def summarise(
        self,
        queries: DataFrame,
        summary: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``summary`` to the queries that overlap each cell and the points in each of that cell's shards.

        ``queries`` need a unique ``query_id`` and a ``reach`` (squared radius), and are read twice. A query is
        paired exactly once with every point within its radius, along with the rest of that point's shard.
        Tasks emit only the summary rows, never the pairs.
        """
        axes, tree = self.axes, self.cells
        num_query_buckets = max(1, math.ceil(queries.count() / self.cell_points))

        def route_queries(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in pdfs:
                for batch in _iter_row_batches(pdf, len(tree.leaves)):
                    query_idx, cell_ids = tree.leaves_within(
                        batch[axes].to_numpy(),
                        batch.reach.to_numpy() * TOLERANCE_FACTOR,
                    )
                    yield batch.iloc[query_idx].assign(cell=cell_ids)

        def apply_summary(
            queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            if queries_pdf.empty or points_pdf.empty:
                return pd.DataFrame()
            return summary(queries_pdf, points_pdf)

        bucketed_queries = queries.selectExpr(
            "*", f"pmod(hash(query_id), {num_query_buckets}) as lane", "0L as cell"
        )
        routed_queries = bucketed_queries.mapInPandas(
            route_queries, bucketed_queries.schema
        ).join(self.shards, "cell")
        replicated_points = self.points.selectExpr(
            "*", f"explode(sequence(0, {num_query_buckets - 1})) as lane"
        ).drop("shards")
        routed_queries = routed_queries.selectExpr(
            "*", "explode(sequence(0L, shards - 1)) as shard"
        )
        # This stage is CPU-heavy for its data size, so fix the partition count to stop AQE from coalescing it.
        group_keys = ["cell", "shard", "lane"]
        left, right = (
            side.repartition(get_shuffle_partitions(side), *group_keys)
            for side in (routed_queries, replicated_points)
        )
        return (
            left.groupBy(group_keys)
            .cogroup(right.groupBy(group_keys))
            .applyInPandas(apply_summary, schema)
        )


def iter_squared_distances(
    query_coords: np.ndarray, point_coords: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield batches of (row slice of ``query_coords``, squared distance matrix with one column per point).

    Each batch is one matrix product. Coordinates are centered first to keep rounding errors small.
    """
    query_coords, point_coords = (
        coords - np.median(point_coords, axis=0)
        for coords in (query_coords, point_coords)
    )
    left = np.column_stack(
        [-2 * query_coords, (query_coords**2).sum(1), np.ones(len(query_coords))]
    )
    right = np.vstack(
        [point_coords.T, np.ones(len(point_coords)), (point_coords**2).sum(1)]
    )
    left = np.ascontiguousarray(left)
    right = np.ascontiguousarray(right)
    batch_size = max(1, PAIRS_AT_ONCE // len(point_coords))
    for start in range(0, len(query_coords), batch_size):
        row_slice = slice(start, start + batch_size)
        yield row_slice, left[row_slice] @ right


def _iter_row_batches(pdf: pd.DataFrame, pairs_per_row: int) -> Iterator[pd.DataFrame]:
    batch_size = max(1, PAIRS_AT_ONCE // pairs_per_row)
    return (
        pdf.iloc[start : start + batch_size] for start in range(0, len(pdf), batch_size)
    )


def _partition_space(
    queries: DataFrame,
    points: DataFrame,
    cell_points: int,
    min_cell_points: int | None = None,
) -> tuple[_KDTree, np.ndarray, int]:
    """Return a k-d tree with at least one cell per shuffle partition, the sampled points, and the shards per cell.

    There are fewer cells than partitions if there aren't ``min_cell_points`` rows for each.
    The sample has at most 2^20 distinct coordinates. It includes the queries, so the splits balance both sides.
    If the cells are still too large, each cell's queries and points are sharded and every pair of shards is compared.
    """
    coords = queries.withColumn("is_point", F.lit(0.0)).union(
        points.withColumn("is_point", F.lit(1.0))
    )
    row_count = coords.count()
    min_cells = (
        min(get_shuffle_partitions(coords), row_count // min_cell_points + 1)
        if min_cell_points
        else get_shuffle_partitions(coords)
    )
    sample_size = SAMPLED_POINTS_PER_CELL * min(
        MAX_CELLS, max(min_cells, math.ceil(row_count / cell_points))
    )
    sampled_rows = (
        coords.sample(min(1.0, 2 * sample_size / max(row_count, 1)), seed=0)
        .distinct()
        .take(sample_size)
    )
    sample = np.array(sampled_rows).reshape(-1, len(coords.columns))
    num_shards = max(1, math.ceil(row_count / (MAX_CELLS * cell_points)))
    return (
        _KDTree(sample[:, :-1], SAMPLED_POINTS_PER_CELL),
        sample[sample[:, -1] == 1, :-1],
        num_shards,
    )


def _to_matrix(coords: pd.Series) -> np.ndarray:
    return np.concatenate(coords.to_numpy()).reshape(len(coords), -1)


class _KDTree:
    """A balanced k-d tree over ``coords``. Node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, coords: np.ndarray, leaf_size: int):
        self.depth = max(0, (len(coords) // leaf_size).bit_length() - 1)
        self.axis, self.cut = np.zeros(2**self.depth, dtype=int), np.zeros(
            2**self.depth
        )
        rows_by_node = {1: np.arange(len(coords))}
        for node in range(1, 2**self.depth):
            rows = rows_by_node.pop(node)
            sorted_coords = np.sort(coords[rows], axis=0)
            self.axis[node] = np.argmax(
                sorted_coords[3 * len(rows) // 4] - sorted_coords[len(rows) // 4]
            )
            self.cut[node] = sorted_coords[len(rows) // 2, self.axis[node]]
            rows = rows[np.argsort(coords[rows, self.axis[node]])]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.split(
                rows, [len(rows) // 2]
            )
        self.leaves = list(rows_by_node.values())

    def leaf_of(self, coords: np.ndarray) -> np.ndarray:
        node = np.ones(len(coords), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                coords[np.arange(len(coords)), self.axis[node]] >= self.cut[node]
            )
        return node - 2**self.depth

    def leaves_within(
        self, coords: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query indices and the leaves whose bounding box is within that query's radius."""
        query_idx = np.arange(len(coords))
        node = np.ones(len(coords), dtype=np.int64)
        squared_offsets = np.zeros(coords.shape)
        for _ in range(self.depth):
            offset = coords[query_idx, self.axis[node]] - self.cut[node]
            far_squared_offsets = squared_offsets.copy()
            far_squared_offsets[np.arange(len(query_idx)), self.axis[node]] = offset**2
            crosses_split = far_squared_offsets.sum(axis=1) <= squared_radii[query_idx]
            near_child = 2 * node + (offset >= 0)
            query_idx = np.concatenate([query_idx, query_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            squared_offsets = np.concatenate(
                [squared_offsets, far_squared_offsets[crosses_split]]
            )
        return query_idx, node - 2**self.depth


class _LocalPointIndex:
    """An in-memory k-d tree index over one task's points, with leaves padded to equal width."""

    def __init__(self, coords: np.ndarray, ids: np.ndarray, k: int):
        self.k = k
        self.cuts = _KDTree(coords, max(LEAF_SIZE, k))
        num_leaves = len(self.cuts.leaves)
        width = max(map(len, self.cuts.leaves))
        self.places = np.full((num_leaves, coords.shape[1], width), np.nan)
        self.ids = np.zeros((num_leaves, width), dtype=np.int64)
        for leaf, rows in enumerate(self.cuts.leaves):
            self.places[leaf, :, : len(rows)], self.ids[leaf, : len(rows)] = (
                coords[rows].T,
                ids[rows],
            )

    def sure_reach(self, coords: np.ndarray) -> np.ndarray:
        """Return a squared radius per query that contains ``k`` points of its own leaf, or infinity if it has fewer."""
        if self.ids.shape[1] < self.k:
            return np.full(len(coords), np.inf)
        batches = np.array_split(coords, math.ceil(len(coords) / QUERY_BATCH_SIZE))
        squared_radii = [
            np.sort(self._squares(batch, self.cuts.leaf_of(batch)))[:, self.k - 1]
            * TOLERANCE_FACTOR
            for batch in batches
        ]
        return np.concatenate(squared_radii)

    def search(self, queries_pdf: pd.DataFrame) -> pd.DataFrame:
        """Return the ``k`` nearest indexed points within each query's radius."""
        coords = _to_matrix(queries_pdf.place)
        squared_radii = np.minimum(
            queries_pdf.reach.to_numpy(), self.sure_reach(coords)
        )
        query_idx, leaf_idx = self.cuts.leaves_within(coords, squared_radii)
        squared_distances = self._squares(coords[query_idx], leaf_idx)
        pair_idx, point_idx = np.nonzero(
            squared_distances <= squared_radii[query_idx, None]
        )
        matches = pd.DataFrame(
            {
                "asker": queries_pdf.asker.to_numpy()[query_idx[pair_idx]],
                "distance": np.sqrt(squared_distances[pair_idx, point_idx]),
                "point_id": self.ids[leaf_idx[pair_idx], point_idx],
            }
        )
        return (
            matches.iloc[np.lexsort([matches.point_id, matches.distance])]
            .groupby("asker")
            .head(self.k)
        )

    def _squares(self, coords: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the squared distances from each query to all points in its corresponding leaf."""
        offsets = self.places[leaves]
        offsets -= coords[:, :, None]
        return np.einsum("qap,qap->qp", offsets, offsets)
