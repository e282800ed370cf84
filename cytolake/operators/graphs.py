"""Connected components, used to group subjects linked by conflicting sample assignments."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.operators.joins import join_lookup
from cytolake.sources.scratch import stage

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges that a task contracts at a time.
LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with its component's minimum id as ``root``, ignoring self-loops."""
    return (
        contract_to_stars(stage(edges))
        .selectExpr("explode(array(node, root)) as node", "root")
        .distinct()
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return the ``connected_components`` of staged edges as a staged table, excluding the root nodes' own rows.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Paths shrink by a factor in each
    iteration and no step collects a node's neighbours, so it scales to long paths and high-degree nodes.
    """
    num_tasks = edges.count() // LINKS_PER_TASK + 1
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as parent"
    )
    contracted = stage(_contract_partitions(oriented_edges, num_tasks))
    while not _is_star_forest(contracted):
        contracted = stage(
            _contract_partitions(_small_star(stage(_large_star(contracted))), num_tasks)
        )
    return contracted.withColumnRenamed("parent", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = join_lookup(edges, min_parents, ["parent"], "left", spread_by="node")
    return joined.selectExpr("node", "coalesce(lowest, parent) as parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = join_lookup(edges, min_parents, ["node"], spread_by="parent")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) as node", "lowest as parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (id, has_parent)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(has_parent) and count(*) > 1 as open"))
        .filter("open")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Contract each partition's edges into stars locally, like a map-side combine, to save iterations."""
    return edges.coalesce(num_tasks).mapInArrow(
        _contract_chunks, "node bigint, parent bigint"
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches):
        ids, endpoints = np.unique(
            np.concatenate([chunk["node"], chunk["parent"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        has_parent = ids[root] != ids
        yield pa.record_batch(
            {"node": ids[has_parent], "parent": ids[root[has_parent]]}
        )


def find_mixup_groups(loadable: DataFrame, samples: DataFrame) -> DataFrame:
    """Group subjects that are connected by sample ids assigned to more than one subject.

    Each subject is linked only to the minimum subject id for the sample. This gives the same
    components as linking all pairs, with one edge per assignment.
    """
    assignment_columns = ["sample_id", "subject_id"]
    assignments = samples.select(assignment_columns).union(
        stage(loadable.select(assignment_columns).distinct())
    )
    subject_id_bounds = assignments.groupBy("sample_id").agg(
        F.min("subject_id").alias("lowest"), F.max("subject_id").alias("highest")
    )
    conflicts = stage(subject_id_bounds.filter("lowest < highest").drop("highest"))
    edges = join_lookup(assignments, conflicts, ["sample_id"], spread_by="subject_id")
    members = connected_components(
        edges.selectExpr("subject_id as a", "lowest as b").distinct()
    )

    conflict_counts = conflicts.groupBy(F.col("lowest").alias("node")).agg(
        F.count("*").alias("disputes")
    )
    members = stage(
        members.join(conflict_counts, "node", "left").toDF(
            "subject_id", "group_id", "disputes"
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("disputes").alias("disputed_samples")
    )
    enriched = join_lookup(members, group_stats, ["group_id"], spread_by="subject_id")
    return enriched.select("subject_id", "group_id", "group_size", "disputed_samples")
