"""Tests that compare reports on a small synthetic trial with hand-calculated values."""

from __future__ import annotations

import math

import pytest

from cytolake.plans import analyses, dashboard, quality, reports
from tests.support import (
    cohort,
    line,
    project,
    sample,
    subject,
    collect_sorted_tuples,
    write_data_folder,
)

B_CELL_FILTER = "population = 'b_cell'"


def make_b_cell_sample(sample_id, subject_id, percentage, time=0):
    """Build a sample with the given percentage of B cells and the remainder as CD8 T cells."""
    return sample(sample_id, subject_id, (percentage, 100 - percentage, 0, 0, 0), time)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture(scope="module")
def trial(spark, tmp_path_factory):
    """Write two studies, each with two responders and two non-responders, plus two young healthy donors."""
    patients = [
        subject(
            n, project_id=1 + (n > 4), response="yes" if n in (1, 2, 5, 6) else "no"
        )
        for n in range(1, 9)
    ]
    patients[-1]["sex"] = "F"
    donors = [
        subject(n, project_id=3, condition="healthy", age=30, response=None)
        for n in (20, 21)
    ]
    baseline_samples = [
        make_b_cell_sample(n, n, value)
        for n, value in enumerate((10, 20, 20, 40, 30, 50, 10, 30), 1)
    ]
    final_samples = [
        make_b_cell_sample(10 + n, n, value, 14)
        for n, value in enumerate((14, 22, 21, 41), 1)
    ]
    raw_rows = [
        line(1, sample="sample50", age="60.5"),
        line(2, sample="sample50", b_cell="NA"),
        line(3, sample="sample050", delivery_id=2),
        line(4, sample="sample50", delivery_id=2),
        line(5, sample="sample1", delivery_id=2),
    ]
    cohorts = [
        cohort(1, time_point=14),
        cohort(2, project_names=["prj2"], sex="F"),
        cohort(3, time_point=0),
    ]
    return spark, write_data_folder(
        tmp_path_factory.mktemp("trial"),
        projects=map(project, (1, 2, 3)),
        subjects=patients + donors,
        samples=[
            *baseline_samples,
            *final_samples,
            make_b_cell_sample(20, 20, 15),
            make_b_cell_sample(21, 21, 40),
            make_b_cell_sample(22, 20, 90),
        ],
        cell_counts=raw_rows,
        cohorts=cohorts,
    )


def test_attrition_applies_filters_cumulatively(trial):
    steps = collect_sorted_tuples(
        dashboard.cohort_attrition(*trial).filter("cohort_id = 2"),
        "step",
        "sample_count",
        "subject_count",
    )
    assert steps == [(0, 15, 10), *((step, 4, 4) for step in range(1, 8)), (8, 1, 1)]


def test_cohort_overlap_counts_shared_subjects_across_different_samples(trial):
    pairs = collect_sorted_tuples(dashboard.cohort_overlap(*trial))
    assert pairs == [(1, 2, 4, 1, 0, 0), (1, 3, 4, 8, 4, 0.5), (2, 3, 1, 8, 1, 1 / 8)]


def test_cube_counts_distinct_subjects_when_time_is_rolled_up(trial):
    cube_df = dashboard.filter_cube(*trial).filter(
        "coalesce(condition, treatment, response, sample_type, sex) is null"
    )
    actual = collect_sorted_tuples(
        cube_df,
        "time_from_treatment_start",
        "sample_count",
        "subject_count",
        "avg_b_cell",
    )
    assert actual == approx_rows(
        (None, 12, 8, 308 / 12), (0, 8, 8, 26.25), (14, 4, 4, 24.5)
    )


def test_healthy_range_uses_one_sample_per_donor_and_inclusive_bounds(trial):
    flags = collect_sorted_tuples(
        analyses.healthy_range_flags(*trial).filter(B_CELL_FILTER),
        "sample_id",
        "range_low",
        "range_high",
        "side",
    )
    assert flags == [
        (n, 15, 40, "high" if n in (6, 14) else "low") for n in (1, 6, 7, 11, 14)
    ]


def test_correlation_with_constant_population_is_null(trial):
    correlations_df = analyses.population_correlation(*trial).filter(
        "condition = 'melanoma' and population_a = 'b_cell'"
    )
    assert [
        row[2:] for row in collect_sorted_tuples(correlations_df)[:2]
    ] == approx_rows(("cd4_t_cell", 8, None, None), ("cd8_t_cell", 8, -1, -1))


def test_pooled_effect_uses_inverse_variance_weights(trial):
    assert collect_sorted_tuples(
        analyses.pooled_responder_effect(*trial)
        .filter(B_CELL_FILTER)
        .drop("population")
    ) == approx_rows(
        ("All Studies", 4, 4, -20 / 13, math.sqrt(1000 / 13)),
        ("prj1", 2, 2, -15, math.sqrt(125)),
        ("prj2", 2, 2, 20, math.sqrt(200)),
    )


def test_tied_samples_have_same_percentile(trial):
    standardized_df = analyses.project_standardized_frequencies(*trial).filter(
        f"{B_CELL_FILTER} and project_name = 'prj2'"
    )
    expected = approx_rows(
        (5, 0, 0.75), (6, math.sqrt(1.5), 1), (7, -math.sqrt(1.5), 0.25), (8, 0, 0.75)
    )
    assert (
        collect_sorted_tuples(standardized_df, "sample_id", "z_score", "percentile")
        == expected
    )


def test_tied_subjects_have_same_quartile(trial):
    quartiles_df = analyses.response_rate_by_quartile(*trial).filter(
        "population in ('b_cell', 'cd4_t_cell')"
    )
    assert collect_sorted_tuples(quartiles_df)[3:] == [
        ("b_cell", 4, 2, 1, 0.5, 40, 50),
        ("cd4_t_cell", 1, 8, 4, 0.5, 0, 0),
    ]


def test_t_statistic_is_null_for_zero_variance_changes(trial):
    changes_df = analyses.paired_change_summary(*trial).filter(B_CELL_FILTER)
    actual = collect_sorted_tuples(
        changes_df, "response", "risers", "mean_change", "std_change", "t_stat"
    )
    assert actual == approx_rows(("no", 2, 1, 0, None), ("yes", 2, 3, math.sqrt(2), 3))


def test_trends_are_ranked_by_absolute_difference(trial):
    ranked = collect_sorted_tuples(
        reports.responder_trend_ranking(*trial).drop("project_name")
    )
    assert ranked[:3] == [
        ("b_cell", 3, 1, 2, 1),
        ("cd4_t_cell", 0, 0, 0, 3),
        ("cd8_t_cell", -3, -1, -2, 1),
    ]


def test_rejected_row_does_not_mark_later_row_as_duplicate(trial):
    assert collect_sorted_tuples(quality.delivery_reconciliation(*trial)) == [
        (1, 2, 1, 0, 0, 1),
        (2, 3, 0, 1, 2, 0),
    ]


def test_updates_to_stored_null_are_reported_as_ignored_changes(trial):
    assert collect_sorted_tuples(
        quality.ignored_changes(*trial).filter("entity_id = 50")
    ) == [("sample", 50, "b_cell", 2, 3, 4, True)]


@pytest.mark.parametrize(
    "query",
    [
        reports.melanoma_box_outliers,
        reports.melanoma_time_box_outliers,
        dashboard.cohort_box_outliers,
    ],
)
def test_outliers_must_be_strictly_outside_tukey_fence(spark, tmp_path, query):
    # In both groups the quartiles are 2.5 and 6.5, so the upper fence is 12.5.
    samples = [
        make_b_cell_sample(10 * subject_id + value, subject_id, value)
        for subject_id in (1, 2)
        for value in range(1, 8)
    ]
    tables = {
        "projects": [project(1)],
        "subjects": [subject(1), subject(2, response="no")],
        "cohorts": [cohort(1)],
    }
    folder = write_data_folder(
        tmp_path,
        samples=[
            *samples,
            make_b_cell_sample(18, 1, 12.5),
            make_b_cell_sample(28, 2, 12.51),
        ],
        **tables,
    )
    assert collect_sorted_tuples(
        query(spark, folder).filter(B_CELL_FILTER), "sample", "percentage", "side"
    ) == [(28, 12.51, "high")]
