"""Joins across the project, subject and sample hierarchy. Orphan rows (with no stored parent) are dropped.

Both join keys can be skewed: a control donor can have a large share of all samples, and one study a
large share of all subjects. Both joins therefore use ``join_lookup``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.predicates import fill_nulls
from cytolake.operators.joins import join_lookup
from cytolake.schema import ENTITIES, POPULATIONS, SUBJECT_TRAITS, TIME, Entity
from cytolake.sources.store import Tables


def join_subjects(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Inner join ``samples`` to ``subjects``, adding the subject columns to each sample."""
    return join_lookup(samples, subjects, ["subject_id"], spread_by="sample_id")


def join_projects(
    df: DataFrame, projects: DataFrame, spread_by: str = "subject_id"
) -> DataFrame:
    """Inner join ``df`` to ``projects``, adding the project name to each row."""
    return join_lookup(df, projects, ["project_id"], spread_by=spread_by)


def filter_samples_by_subjects(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the samples whose subject is in ``subjects``."""
    matched = join_lookup(
        samples,
        subjects.select("subject_id"),
        ["subject_id"],
        "left_semi",
        spread_by="sample_id",
    )
    return matched.select(samples.columns)


def build_subject_view(subjects: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each subject with its project name, including subjects with no samples."""
    return join_projects(subjects, projects).select(*subjects.columns, "project_name")


def build_sample_view(tables: Tables) -> DataFrame:
    """Return a denormalized view of each sample with all of its subject and project columns."""
    joined = join_projects(
        join_subjects(tables.samples, tables.subjects),
        tables.projects,
        spread_by="sample_id",
    )
    return joined.select(
        *("sample_id", "sample_name", "sample_type", TIME, *POPULATIONS),
        *("subject_id", "subject_name", *SUBJECT_TRAITS),
        *("project_id", "project_name"),
    )


def union_tables(tables: Tables | Mapping[Entity, DataFrame]) -> DataFrame:
    """Union all tables, including orphan rows.

    The result has ``table_name``, ``row_id``, ``row_name``, ``parent_id`` and each table's remaining columns.
    """

    def to_common_schema(entity: Entity) -> DataFrame:
        renames = {entity.key: "row_id", entity.label: "row_name"}
        renames |= {entity.parent.key: "parent_id"} if entity.parent else {}
        return (
            tables[entity]
            .withColumnsRenamed(renames)
            .select(F.lit(entity.table).alias("table_name"), "*")
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(to_common_schema, ENTITIES),
    )


def build_subject_roster(tables: Tables) -> DataFrame:
    """Return every enrolled subject with its sampling history, including those never sampled."""
    visits = tables.samples.groupBy("subject_id", TIME).agg(F.count("*").alias("draws"))
    history = visits.groupBy("subject_id").agg(
        F.sum("draws").alias("sample_count"),
        F.count(TIME).alias("time_count"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )
    enrolled = build_subject_view(tables.subjects, tables.projects).select(
        "subject_id",
        "project_name",
        "condition",
        "treatment",
        fill_nulls("response").alias("response_label"),
    )
    return enrolled.join(history, "subject_id", "left").fillna(
        0, ["sample_count", "time_count"]
    )


def compute_project_totals(tables: Tables) -> DataFrame:
    """Compute each project's subject count, sample count and total cell count, as a checksum of a store."""
    cell_total_sql = " + ".join(f"coalesce({name}, 0)" for name in POPULATIONS)
    subject_totals = tables.samples.groupBy("subject_id").agg(
        F.count("*").alias("draws"), F.expr(f"sum({cell_total_sql}) as cells")
    )
    project_totals = (
        tables.subjects.join(subject_totals, "subject_id", "left")
        .groupBy("project_id")
        .agg(
            F.count("*").alias("subject_count"),
            F.sum("draws").alias("sample_count"),
            F.sum("cells").alias("cell_sum"),
        )
    )
    return tables.projects.join(project_totals, "project_id", "left").fillna(0)
