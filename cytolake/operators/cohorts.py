"""Select samples using the dashboard's eight filters, for a single cohort or a table of saved cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.predicates import Missing, all_of, equals, in_range, isin_or_all
from cytolake.operators.hierarchy import (
    build_sample_view,
    build_subject_view,
    join_subjects,
)
from cytolake.operators.joins import join_lookup
from cytolake.operators.tuning import filter_without_pushdown
from cytolake.schema import POPULATIONS, TIME
from cytolake.sources.scratch import StageFn
from cytolake.sources.store import Tables
from cytolake.study import (
    ANY_VALUE,
    BASELINE_TIME,
    ENROLMENT_AGES,
    MALE,
    MELANOMA,
    NOT_ASSESSED,
    PBMC,
    RESPONDER,
    STUDY_DRUG,
)


@dataclass(frozen=True)
class Cohort:
    """Filter criteria for one cohort. ``None`` disables a filter and ``MISSING`` matches nulls.

    As on the dashboard, the age filter is enabled by default, and an empty project list matches all projects.
    """

    projects: Sequence[str] = ()
    condition: str | Missing | None = None
    treatment: str | Missing | None = None
    response: str | Missing | None = None
    sample_type: str | Missing | None = None
    time: int | Missing | None = None
    age: tuple[int, int] | None = ENROLMENT_AGES
    sex: str | Missing | None = None

    def __post_init__(self) -> None:
        if isinstance(self.projects, str):
            raise TypeError("projects must be a list of names, not one name")

    def accepts_subject(self) -> Column:
        """Return the predicate for the six subject- and project-level filters."""
        predicates = [
            equals(trait, getattr(self, trait))
            for trait in ("condition", "treatment", "response", "sex")
        ]
        return all_of(
            [
                isin_or_all("project_name", self.projects),
                in_range("age", self.age),
                *predicates,
            ]
        )

    def accepts_sample(self) -> Column:
        """Return the predicate for the two sample-level filters."""
        return equals("sample_type", self.sample_type) & equals(TIME, self.time)

    def samples(self, tables: Tables) -> DataFrame:
        """Return matching samples joined to their subject and project. Every filter is pushed down to its scan."""
        projects = tables.projects.filter(isin_or_all("project_name", self.projects))
        subjects = tables.subjects.filter(replace(self, projects=()).accepts_subject())
        return build_sample_view(
            Tables(projects, subjects, tables.samples.filter(self.accepts_sample()))
        )

    def subjects(self, tables: Tables) -> DataFrame:
        """Return the distinct subjects with at least one matching sample."""
        subject_ids = (
            tables.samples.filter(self.accepts_sample()).select("subject_id").distinct()
        )
        eligible = build_subject_view(tables.subjects, tables.projects).filter(
            self.accepts_subject()
        )
        return eligible.join(subject_ids, "subject_id", "left_semi")


# The batch reports cover melanoma patients of every age.
MELANOMA_PATIENTS = Cohort(condition=MELANOMA, age=None)
MALE_RESPONDERS_AT_BASELINE = Cohort(
    condition=MELANOMA,
    treatment=STUDY_DRUG,
    response=RESPONDER,
    sample_type=PBMC,
    time=BASELINE_TIME,
    sex=MALE,
)

# Two filters from `explode_cohort_filters` are join keys. The rest are SQL predicates on the subject and the sample.
_FILTER_JOIN_KEYS = {"want_project_name": "project_name", "want_condition": "condition"}
_SUBJECT_PREDICATE = f"""
    (want_treatment is null or want_treatment = treatment)
    and (want_response is null or nullif(want_response, '{NOT_ASSESSED}') <=> response)
    and (want_sex is null or want_sex = sex)
    and (min_age is null or age between min_age and max_age)
"""
_SAMPLE_PREDICATE = f"""
    (want_sample_type is null or want_sample_type = sample_type) and (want_time is null or want_time = {TIME})
"""


def explode_cohort_filters(cohorts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode saved cohorts into one row per cohort and selected project.

    Filter values are in the ``want_`` columns, ``min_age`` and ``max_age``. Null matches any value.
    """
    projects = F.when(
        F.size("project_names") == 0, F.array(F.lit(None).cast("string"))
    ).otherwise(F.array_distinct(F.array_compact("project_names")))
    string_columns = ("condition", "treatment", "response", "sample_type", "sex")
    return cohorts.select(
        "cohort_id",
        *carry,
        F.explode(projects).alias("want_project_name"),
        *(
            F.nullif(column, F.lit(ANY_VALUE)).alias(f"want_{column}")
            for column in string_columns
        ),
        F.col("time_point").alias("want_time"),
        "min_age",
        "max_age",
    )


def explode_with_wildcard(column: str) -> Column:
    """Explode a column into the filter values that match it: the value itself and a null wildcard."""
    return F.expr(f"explode(if({column} is null, array(null), array({column}, null)))")


def match_subjects(df: DataFrame, filters: DataFrame, spread_by: str) -> DataFrame:
    """Join each row of subject attributes to every matching row from ``explode_cohort_filters``.

    This is a single-pass equi-join. The project and condition join keys are each exploded with a
    wildcard, and the remaining subject filters are applied to the joined rows.
    """
    for join_key, column in _FILTER_JOIN_KEYS.items():
        df = df.withColumn(join_key, explode_with_wildcard(column))
    return join_lookup(
        df, filters, list(_FILTER_JOIN_KEYS), spread_by=spread_by, nulls_match=True
    ).filter(_SUBJECT_PREDICATE)


def match_samples(sample_view: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return each row from ``build_sample_view`` once per matching saved cohort, with the ``cohort_id``."""
    matched = match_subjects(
        sample_view, explode_cohort_filters(cohorts), "sample_id"
    ).filter(_SAMPLE_PREDICATE)
    return matched.select("cohort_id", *sample_view.columns)


def get_cohort_samples(tables: Tables, cohorts: DataFrame) -> DataFrame:
    """Return each saved cohort's samples, joined to their subject and project."""
    return match_samples(build_sample_view(tables), cohorts)


def prefilter_tables(tables: Tables, filters: DataFrame) -> Tables:
    """Push the overall min/max bounds of the ``explode_cohort_filters`` rows down to the table scans."""
    bound_columns = {
        name: (f"want_{name}",) * 2
        for name in ("condition", "treatment", "sex", "sample_type")
    }
    bound_columns |= {"age": ("min_age", "max_age"), TIME: ("want_time",) * 2}
    range_exprs = (
        f"if(count({low}) = count(*), array(min({low}), max({high})), null)"
        for low, high in bound_columns.values()
    )
    ranges = dict(zip(bound_columns, filters.selectExpr(*range_exprs).first()))

    def apply_range_filters(table: DataFrame) -> DataFrame:
        return table.filter(
            all_of(in_range(name, ranges.get(name)) for name in table.columns)
        )

    return Tables(
        tables.projects,
        apply_range_filters(tables.subjects),
        apply_range_filters(tables.samples),
    )


def tag_samples_with_cohorts(
    tables: Tables, cohorts: DataFrame, stage_fn: StageFn
) -> DataFrame:
    """Return one row per sample that matches any saved cohort, with its ``cohort_ids``, study and response.

    Cohorts are matched once per subject, so only the two sample-level filters are evaluated per sample.
    """
    filters = explode_cohort_filters(cohorts)
    tables = prefilter_tables(tables, filters)
    matches = match_subjects(
        build_subject_view(tables.subjects, tables.projects), filters, "subject_id"
    )
    sample_filters = F.collect_list(
        F.struct("cohort_id", "want_sample_type", "want_time")
    ).alias("wishes")
    subjects = stage_fn(
        matches.groupBy("subject_id", "project_name", "response").agg(sample_filters)
    )
    cohort_ids_sql = f"filter(wishes, wish -> {_SAMPLE_PREDICATE.replace('want_', 'wish.want_')}).cohort_id as cohort_ids"
    tagged = join_subjects(tables.samples, subjects).selectExpr(
        "sample_id",
        "subject_id",
        "project_name",
        "response",
        TIME,
        *POPULATIONS,
        cohort_ids_sql,
    )
    return filter_without_pushdown(tagged, F.size("cohort_ids") > 0)


def get_cohort_members(tables: Tables, cohorts: DataFrame) -> DataFrame:
    """Return the distinct subjects with at least one matching sample, per saved cohort.

    Samples are first deduplicated by subject, type and time, which leaves few rows per subject.
    Subjects are repartitioned before the cohort join fans them out, and the semi-join reuses that shuffle.
    """
    subjects = build_subject_view(tables.subjects, tables.projects).repartition(
        "subject_id"
    )
    visits = tables.samples.selectExpr(
        "subject_id as sampled_id", "sample_type", TIME
    ).distinct()
    has_sample = F.expr(f"subject_id = sampled_id and {_SAMPLE_PREDICATE}")
    members = match_subjects(
        subjects, explode_cohort_filters(cohorts), "subject_id"
    ).join(visits, has_sample, "left_semi")
    return members.select("cohort_id", *subjects.columns)
