"""Cohort size metrics: attrition, facet previews, pairwise overlap and a cube of all filter combinations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.predicates import in_range, fill_nulls
from cytolake.operators.browsing import get_facet_values, with_page_bounds
from cytolake.operators.cohorts import (
    explode_with_wildcard,
    match_subjects,
    explode_cohort_filters,
)
from cytolake.operators.hierarchy import join_projects
from cytolake.schema import SUBJECT_TRAITS, TIME
from cytolake.sources.store import Tables
from cytolake.study import ANY_VALUE, ENROLMENT_AGES, NOT_ASSESSED

SAMPLE_FILTERS = ("sample_type", TIME)
SIZE_COLUMNS = ["sample_count", "subject_count"]

# Attrition steps in order. Each maps its filter columns to the SQL value that disables the filter.
ATTRITION_STEPS = {
    "start": {},
    "project": {"project_names": "array()"},
    "condition": {"condition": f"'{ANY_VALUE}'"},
    "treatment": {"treatment": f"'{ANY_VALUE}'"},
    "response": {"response": f"'{ANY_VALUE}'"},
    "sample_type": {"sample_type": f"'{ANY_VALUE}'"},
    "time": {"time_point": "null"},
    "age": {"min_age": "null", "max_age": "null"},
    "sex": {"sex": f"'{ANY_VALUE}'"},
}
# Maps each facet (drop-down filter) to its attrition step.
FACET_STEPS = {
    "project_name": "project",
    **{
        name: name
        for name in ("condition", "treatment", "response", "sex", "sample_type")
    },
    TIME: "time",
}


def compute_attrition(tables: Tables, cohorts: DataFrame) -> DataFrame:
    """Count the samples and subjects remaining after each filter of each saved cohort.

    Each step is treated as a cohort with the later filters disabled. Steps are matched against
    pre-aggregated segments, so sample-level work doesn't grow with the number of cohorts.
    """
    step = F.posexplode(F.array(*map(F.lit, ATTRITION_STEPS))).alias(
        "step", "filter_name"
    )
    cumulative_filters = {
        column: F.expr(f"if(step >= {step_index}, {column}, {disabled_value})")
        for step_index, columns in enumerate(ATTRITION_STEPS.values())
        for column, disabled_value in columns.items()
    }
    filters = explode_cohort_filters(
        cohorts.select("*", step).withColumns(cumulative_filters), carry=["step"]
    )
    segments = _aggregate_segments(tables, ["project_name", *SUBJECT_TRAITS])
    sizes = (
        match_subjects(segments, filters, spread_by="age")
        .filter(f"want_sample_type <=> sample_type and want_time <=> {TIME}")
        .groupBy("cohort_id", "step")
        .agg(*(F.sum(size).alias(size) for size in SIZE_COLUMNS))
    )
    steps = cohorts.select("cohort_id", step).join(sizes, ["cohort_id", "step"], "left")
    return steps.withColumn("step", F.col("step").cast("bigint")).fillna(
        0, SIZE_COLUMNS
    )


def preview_filter_choices(tables: Tables, cohorts: DataFrame) -> DataFrame:
    """Compute each saved cohort's size and first-page bounds for every value of each facet, one facet at a time.

    A cohort is matched once per facet with that filter disabled, and the matches are grouped by the facet column,
    so the cost doesn't grow with the number of facet values.
    """
    facet = F.explode(F.array(*map(F.lit, FACET_STEPS))).alias("facet")
    filter_overrides = {
        column: F.expr(f"if(facet = '{name}', {disabled_value}, {column})")
        for name, step in FACET_STEPS.items()
        for column, disabled_value in ATTRITION_STEPS[step].items()
    }
    filters = explode_cohort_filters(
        cohorts.select("*", facet).withColumns(filter_overrides), carry=["facet"]
    )
    when_clauses = " ".join(
        f"when '{name}' then {_matching_choices_sql(name)}" for name in FACET_STEPS
    )
    keys = ["cohort_id", "facet", "value"]
    sizes = (
        match_subjects(
            _aggregate_segments(tables, ["project_name", *SUBJECT_TRAITS]),
            filters,
            spread_by="age",
        )
        .filter("facet = 'sample_type' or want_sample_type <=> sample_type")
        .filter(f"facet = '{TIME}' or want_time <=> {TIME}")
        .withColumn(
            "value", F.expr(f"explode(array_compact(case facet {when_clauses} end))")
        )
        .groupBy(keys)
        .agg(*(F.sum(size).alias(size) for size in SIZE_COLUMNS))
    )
    cohort_facets = cohorts.select("cohort_id", facet)
    facet_values = get_facet_values(tables).filter(F.col("value") != ANY_VALUE)
    choices = (
        cohort_facets.join(facet_values, "facet")
        .select(keys)
        .union(cohort_facets.withColumn("value", F.lit(ANY_VALUE)))
    )
    choice_sizes = choices.join(sizes, keys, "left").fillna(0, SIZE_COLUMNS)
    return with_page_bounds(
        choice_sizes.withColumn("page", F.lit(1).cast("bigint"))
    ).drop("page")


def _matching_choices_sql(facet: str) -> str:
    """Return SQL for the array of facet values that match a segment. Callers must drop the null elements.

    Stored values that collide with the "any" or "not assessed" sentinels can't be selected.
    """
    value_sql = f"nullif(string({facet}), '{ANY_VALUE}')"
    if facet in SAMPLE_FILTERS:
        return f"array(if({facet} is null, '{ANY_VALUE}', {value_sql}))"
    if facet == "response":
        value_sql = f"if(response is null, '{NOT_ASSESSED}', nullif({value_sql}, '{NOT_ASSESSED}'))"
    return f"array('{ANY_VALUE}', {value_sql})"


def build_filter_cube(
    tables: Tables,
    population: str = "b_cell",
    ages: tuple[int, int] | None = ENROLMENT_AGES,
) -> DataFrame:
    """Compute cohort sizes and a population's mean count for every combination of the six single-choice filters.

    Null marks a disabled filter. Null responses are selectable as ``N/A``.
    """
    traits = ["condition", "treatment", "response", "sex"]
    subjects = tables.subjects.filter(in_range("age", ages)).withColumn(
        "response", fill_nulls("response")
    )
    segments = _aggregate_segments(
        Tables(tables.projects, subjects, tables.samples), traits, population
    )
    for trait in traits:
        segments = segments.withColumn(trait, explode_with_wildcard(trait))
    return segments.groupBy(
        "condition", "treatment", "response", *SAMPLE_FILTERS, "sex"
    ).agg(
        *(F.sum(size).alias(size) for size in SIZE_COLUMNS),
        F.try_divide(F.sum("cells"), F.sum("counted")).alias(f"avg_{population}"),
    )


def _aggregate_segments(
    tables: Tables, traits: Sequence[str], population: str = "b_cell"
) -> DataFrame:
    """Aggregate sizes by subject ``traits`` and the two sample filters, where null marks a disabled filter.

    For given sample filter values, a subject belongs to exactly one segment, so distinct subject
    counts can be summed across segments for any selection of traits.
    """
    exploded_samples = tables.samples
    for column in SAMPLE_FILTERS:
        exploded_samples = exploded_samples.withColumn(
            column, explode_with_wildcard(column)
        )
    per_subject = exploded_samples.groupBy("subject_id", *SAMPLE_FILTERS).agg(
        F.count("*").alias("sample_count"),
        F.sum(population).alias("cells"),
        F.count(population).alias("counted"),
    )
    enriched = join_projects(
        per_subject.join(tables.subjects, "subject_id"), tables.projects
    )
    return enriched.groupBy(*traits, *SAMPLE_FILTERS).agg(
        F.count("*").alias("subject_count"),
        *(
            F.sum(column).alias(column)
            for column in ("sample_count", "cells", "counted")
        ),
    )


def compute_cohort_overlap(members: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count the subjects shared by each pair of saved cohorts, given the output of ``get_cohort_members``.

    Subjects are first aggregated by the set of cohorts they belong to, so cohort pairs are generated
    once per distinct set rather than per subject. The set of all cohorts is added with a count of
    zero so that empty and disjoint pairs still get a row.
    """
    memberships = members.groupBy("subject_id").agg(
        F.sort_array(F.collect_list("cohort_id")).alias("cohort_ids")
    )
    membership_counts = memberships.groupBy("cohort_ids").agg(
        F.count("*").alias("subjects")
    )
    all_cohorts = cohorts.agg(
        F.collect_list("cohort_id").alias("cohort_ids"), F.lit(0).alias("subjects")
    )
    overlaps = (
        membership_counts.unionByName(all_cohorts)
        .withColumn("cohort_a", F.explode("cohort_ids"))
        .withColumn("cohort_b", F.explode("cohort_ids"))
        .filter("cohort_a <= cohort_b")
        .groupBy("cohort_a", "cohort_b")
        .agg(F.sum("subjects").alias("shared_subjects"))
    )
    # A cohort's overlap with itself equals its size.
    size = F.expr("max(if(cohort_a = cohort_b, shared_subjects, null))")
    with_sizes = overlaps.withColumns(
        {
            f"subjects_{side}": size.over(Window.partitionBy(f"cohort_{side}"))
            for side in "ab"
        }
    )
    return with_sizes.filter("cohort_a < cohort_b").select(
        *("cohort_a", "cohort_b", "subjects_a", "subjects_b", "shared_subjects"),
        F.expr(
            "try_divide(shared_subjects, subjects_a + subjects_b - shared_subjects)"
        ).alias("jaccard"),
    )
