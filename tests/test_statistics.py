"""Tests for hypothesis testing, estimation and random sampling against brute force or documented error bounds."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cytolake import Store
from cytolake.operators import resampling
from cytolake.operators.cleaning import get_loadable_rows
from cytolake.operators.comparisons import (
    filter_assessed_subjects,
    match_pairs,
    run_rank_tests,
)
from cytolake.operators.longitudinal import detect_drift
from cytolake.operators.sampling import draw_stratified_sample
from cytolake.operators.sketches import estimate_weekly_enrolment
from cytolake.operators.trends import compute_medians_over_time
from cytolake.plans import analyses, dashboard, quality
from cytolake.plans.statements import build_sql_statement
from cytolake.schema import POPULATIONS, SUBJECT, TIME
from cytolake.sources.inputs import read_cell_counts
from tests.support import (
    assert_same_rows,
    query_to_pandas,
    to_pandas,
    line,
    run_sql,
    sample,
    table,
    collect_sorted_tuples,
)

ASSESSED_FILTER = "condition = 'melanoma' AND response IN ('yes', 'no')"
TREATED_FILTER = f"{ASSESSED_FILTER} AND treatment = 'miraclib'"


def split_by_response(df, column="hundredths"):
    return (
        df[df.response == response][column].to_numpy() for response in ("yes", "no")
    )


def test_median_changes_are_exact_decimals(spark):
    cd4_count_by_time = {0: 2981, 7: 3069, 14: 3152}
    samples = [
        sample(time, 1, (10_000 - cd4, 0, cd4, 0, 0), time)
        for time, cd4 in cd4_count_by_time.items()
    ]
    trend = compute_medians_over_time(
        table(spark, "samples", samples), ["population"]
    ).where("population = 'cd4_t_cell'")
    assert [row[3:] for row in collect_sorted_tuples(trend)] == [
        (29.81, None, 0),
        (30.69, 0.88, 0.88),
        (31.52, 0.83, 1.71),
    ]


def test_rank_test_matches_brute_force_pair_counting(case):
    visits = query_to_pandas(
        case[1],
        f"SELECT * FROM visit_cells JOIN subjects USING (subject_id) WHERE {TREATED_FILTER}",
    )
    keys, stats = [], []
    for key, group in visits.groupby([TIME, "population"]):
        yes, no = split_by_response(group)
        if len(yes) and len(no):
            u_stat = (np.sign(yes[:, None] - no) + 1).sum() / 2
            n = len(group)
            variance = len(yes) * len(no) / n * group.hundredths.rank().var()
            z_score = (
                (u_stat - len(yes) * len(no) / 2) / math.sqrt(variance)
                if variance
                else 0
            )
            keys.append(key)
            stats.append(
                [
                    len(yes),
                    len(no),
                    u_stat,
                    z_score,
                    math.erfc(abs(z_score) / math.sqrt(2)),
                ]
            )
    p_values = np.array(stats)[:, -1]
    q_values = [
        min(
            cutoff * len(stats) / (p_values <= cutoff).sum()
            for cutoff in p_values[p_values >= p]
        )
        for p in p_values
    ]
    actual = collect_sorted_tuples(analyses.responder_rank_test(*case))
    assert [row[:2] for row in actual] == keys
    np.testing.assert_allclose(
        [row[2:] for row in actual], np.column_stack([stats, q_values]), rtol=1e-9
    )


def test_rank_test_is_not_significant_when_all_values_tie(spark):
    visits = table(spark, "samples", map(sample, range(4))).withColumn(
        "responded", F.col("sample_id") < 1
    )
    assert {row[2:] for row in collect_sorted_tuples(run_rank_tests(visits))} == {
        (1, 3, 1.5, 0.0, 1.0, 1.0)
    }


def test_bootstrap_interval_matches_subject_level_resampling(case):
    baselines = query_to_pandas(
        case[1], f"SELECT * FROM baseline_cells WHERE {TREATED_FILTER}"
    )
    rng = np.random.default_rng(1)
    actual = collect_sorted_tuples(analyses.bootstrap_median_gap(*case))
    assert actual == collect_sorted_tuples(analyses.bootstrap_median_gap(*case))
    for (population, group), (*counts, diff, low, high) in zip(
        baselines.groupby("population"), actual, strict=True
    ):
        yes, no = split_by_response(group)
        assert (counts, diff) == (
            [population, len(yes), len(no)],
            (np.median(yes) - np.median(no)) / 100,
        )
        diffs = (
            np.subtract(
                *(
                    np.median(rng.choice(arm, (20_000, len(arm))), axis=1)
                    for arm in (yes, no)
                )
            )
            / 100
        )
        # With few subjects the difference has few distinct values, so the tolerance is on the quantile level, not the value.
        assert (
            np.quantile(diffs, 0.02, method="lower")
            <= low
            <= np.quantile(diffs, 0.03, method="higher")
        )
        assert (
            np.quantile(diffs, 0.97, method="lower")
            <= high
            <= np.quantile(diffs, 0.98, method="higher")
        )


def test_permutation_test_matches_subject_level_shuffling(case):
    changes = query_to_pandas(
        case[1],
        f"""SELECT population, project_id, response, v.hundredths - b.hundredths AS change
        FROM visit_cells v JOIN baseline_cells b USING (subject_id, population) WHERE v.{TIME} = 14 AND {ASSESSED_FILTER}""",
    )
    actual = collect_sorted_tuples(analyses.responder_permutation_test(*case))
    rng = np.random.default_rng(1)
    assert actual == collect_sorted_tuples(analyses.responder_permutation_test(*case))
    for (population, group), (*counts, diff, p_value) in zip(
        changes.groupby("population"), actual, strict=True
    ):
        yes, no = split_by_response(group, "change")
        sums = sum(
            rng.permuted(np.tile(stratum.response == "yes", (10_000, 1)), axis=1)
            @ stratum.change.to_numpy()
            for _, stratum in group.groupby("project_id")
        )
        diffs = sums / len(yes) - (group.change.sum() - sums) / len(no)
        expected_p = np.mean(np.abs(diffs) >= abs(yes.mean() - no.mean()) - 1e-9)
        assert (counts, diff) == (
            [population, len(yes), len(no)],
            pytest.approx((yes.mean() - no.mean()) / 100),
        )
        assert abs(p_value - expected_p) <= 0.002 + 0.1 * math.sqrt(
            expected_p * (1 - expected_p)
        )


def test_permutation_test_with_ties_matches_exact_enumeration(spark):
    strata = {1: [10, 0, 0, 30], 2: [500, 500, 520]}
    rows = [
        (key, "b_cell", float(change), i == 0)
        for key in strata
        for i, change in enumerate(strata[key])
    ]
    changes = spark.createDataFrame(
        pd.DataFrame(rows, columns=["project_id", "population", "change", "responded"])
    )
    total = sum(map(sum, strata.values()))
    diffs = [
        abs(Fraction(sum(responders), 2) - Fraction(total - sum(responders), 5))
        for responders in product(*strata.values())
    ]
    p_value = resampling.run_permutation_tests(changes, shuffles=20_000).first().p_value
    assert p_value == pytest.approx(
        np.mean([diff >= diffs[0] for diff in diffs]), abs=0.015
    )


@pytest.mark.parametrize("scale", [1, 10**4, 10**10])
def test_histogram_sample_sums_match_moments_of_sampling_without_replacement(scale):
    values = np.array([-30.0, 0.0, 5.0, 200.0])
    weights = np.array([3, 10, 6, 1]) * scale
    n, sample_size = weights.sum(), 13 * scale
    mean = values @ weights / n
    variance = (
        sample_size * ((values - mean) ** 2 @ weights / n) * (n - sample_size) / (n - 1)
    )
    sums = resampling._sample_sums_without_replacement(
        values, weights, sample_size, 40_000, np.random.default_rng(0)
    )
    assert sums.mean() == pytest.approx(
        sample_size * mean, abs=0.03 * math.sqrt(variance)
    )
    assert sums.var() == pytest.approx(variance, rel=0.05)


def test_matching_pairs_every_subject_of_the_smaller_group_per_stratum(case):
    stratum_columns = ["project_id", "treatment", "sex", "age"]
    rows = run_sql(
        case[1],
        f"SELECT subject_id, response, {', '.join(stratum_columns)} FROM subjects WHERE {ASSESSED_FILTER}",
    )
    attributes = {
        values[0]: values[1:]
        for values in (tuple(row.values()) for row in rows.to_pylist())
        if None not in values
    }
    group_keys = list(attributes.values())
    pairs = collect_sorted_tuples(analyses.matched_responder_pairs(*case))
    assert [pair[:5] for pair in pairs] == [
        (*stratum, i + 1)
        for stratum in sorted({group_key[1:] for group_key in group_keys})
        for i in range(
            min(group_keys.count(("yes", *stratum)), group_keys.count(("no", *stratum)))
        )
    ]
    assert all(
        (attributes[pair[5]], attributes[pair[6]])
        == (("yes", *pair[:4]), ("no", *pair[:4]))
        for pair in pairs
    )
    assert (
        len({subject_id for pair in pairs for subject_id in pair[5:]})
        == 2 * len(pairs)
        > 0
    )
    reordered_df = Store(*case).read(SUBJECT).orderBy(F.desc("subject_name"))
    assert (
        collect_sorted_tuples(match_pairs(filter_assessed_subjects(reordered_df)))
        == pairs
    )


def test_stratified_sample_takes_ten_percent_per_stratum_rounded_up(case):
    query = """SELECT subject_id, project_id, response, count(sample_id)
        FROM subjects LEFT JOIN samples USING (subject_id) GROUP BY ALL"""
    attributes = {
        row["subject_id"]: tuple(row.values())[1:]
        for row in run_sql(case[1], query).to_pylist()
    }
    strata = [values[:2] for values in attributes.values()]
    sampled = collect_sorted_tuples(analyses.stratified_subject_sample(*case))
    sizes = {stratum: strata.count(stratum) for stratum in set(strata)}
    expected_ranks = {
        (*key, i + 1, n) for key, n in sizes.items() for i in range(math.ceil(n / 10))
    }
    assert {row[:4] for row in sampled} == expected_ranks
    assert all(attributes[row[4]] == (*row[:2], row[5]) for row in sampled)
    assert len({row[4] for row in sampled}) == len(sampled)


def test_stratified_sample_is_uniform_and_depends_only_on_the_seed(spark):
    def sample_subject_ids(num_partitions, seed):
        subjects = spark.range(50_000, numPartitions=num_partitions).selectExpr(
            "id as subject_id", "0 as stratum"
        )
        return {
            row.subject_id
            for row in draw_stratified_sample(
                subjects, ["stratum"], Fraction(1, 10), seed
            ).collect()
        }

    first = sample_subject_ids(1, seed=1)
    second = sample_subject_ids(5, seed=2)
    assert first == sample_subject_ids(5, seed=1)
    assert 400 < len(first & second) < 600
    for buckets in (np.array(list(first)) // 5_000, np.array(list(first)) % 10):
        assert np.abs(np.bincount(buckets) - 500).max() < 90


def test_approximate_quartiles_are_within_their_rank_error(case):
    counts = query_to_pandas(
        case[1],
        "SELECT cohort_id, population, count FROM matched_cells WHERE count IS NOT NULL",
    )
    actual = collect_sorted_tuples(dashboard.approx_cohort_quartiles(*case))
    for (key, values), row in zip(
        counts.groupby(["cohort_id", "population"])["count"], actual, strict=True
    ):
        n = len(values)
        assert (*row[:4], row[7]) == (*key, n, values.min(), values.max())
        assert list(row[3:]) == sorted(row[3:])
        for p, quartile in zip((0.25, 0.5, 0.75), row[4:7]):
            assert (values < quartile).sum() <= (p + 0.002) * n + 1
            assert (values <= quartile).sum() >= (p - 0.002) * n - 1


def test_subject_counts_are_exact_within_sketch_capacity(case):
    query = """SELECT project_id, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
        count(*) AS row_count, list(subject_id) AS ids FROM loadable_lines GROUP BY ALL ORDER BY 1, 2"""
    seen, expected = {}, []
    for project_id, week_start, row_count, ids in query_to_pandas(
        case[1], query
    ).itertuples(index=False):
        seen.setdefault(project_id, set()).update(ids)
        expected.append(
            (project_id, week_start, row_count, len(set(ids)), len(seen[project_id]))
        )
    assert collect_sorted_tuples(quality.approx_subject_counts(*case)) == expected


def test_large_subject_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "1L as project_id",
        "id % 200000 as subject_id",
        "timestamp_seconds(id div 100000 * 604800) as received_at",
    )
    columns = ("week_start", "subjects_in_week", "subjects_to_date")
    estimates = collect_sorted_tuples(estimate_weekly_enrolment(df), *columns)
    np.testing.assert_allclose(
        [row[1:] for row in estimates], [(1e5, 1e5), (1e5, 2e5), (1e5, 2e5)], rtol=0.03
    )
    assert (
        collect_sorted_tuples(
            estimate_weekly_enrolment(df.union(df.sample(0.5)).repartition(1)), *columns
        )
        == estimates
    )


def test_drift_with_small_blocks_matches_sql_reference(strained, awkward_dir):
    drift = detect_drift(
        get_loadable_rows(read_cell_counts(strained, awkward_dir)), block_rows=20
    ).toArrow()
    assert drift.num_rows > 200
    assert_same_rows(
        drift, run_sql(awkward_dir, build_sql_statement("repeat_sample_drift"))
    )


def test_drift_flags_any_change_after_constant_history(spark):
    lines = [*map(line, range(21)), line(21, b_cell="101", monocyte="249")]
    drift = to_pandas(
        detect_drift(get_loadable_rows(table(spark, "cell_counts", lines)))
    )
    assert len(drift) == 10 and (drift.std_before == 0).all()
    assert sorted(drift[drift.flagged].population) == ["b_cell", "monocyte"]


@pytest.mark.parametrize("counts", [(9001, -9000, -0.7), (1000001, -1000000, 0.7)])
def test_constant_history_of_large_percentages_has_zero_stddev(spark, counts):
    cells = dict(zip(POPULATIONS, map(str, (*counts, 0, 0))))
    delta = sum(counts) / 10_000
    perturbed = cells | {"monocyte": str(delta), "nk_cell": str(-delta)}
    lines = [*(line(i, **cells) for i in range(21)), line(21, **perturbed)]
    drift = detect_drift(get_loadable_rows(table(spark, "cell_counts", lines)))
    assert collect_sorted_tuples(drift, "std_before") == [(0,)] * 10
    assert collect_sorted_tuples(drift.where("flagged"), "sample_id", "population") == [
        (21, "monocyte"),
        (21, "nk_cell"),
    ]
