"""Test that operators for large and skewed tables match naive implementations while distributing the work."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cytolake import Cohort, Store
from cytolake.operators import browsing, numbering
from cytolake.operators.browsing import get_page, build_page_index, with_page_bounds
from cytolake.operators.cleaning import get_loadable_rows, get_rejected_lines
from cytolake.operators.cohorts import tag_samples_with_cohorts
from cytolake.operators.distributions import (
    compute_box_statistics,
    build_histogram,
    compute_quantiles,
)
from cytolake.operators.frequencies import compute_sorted_frequencies
from cytolake.operators.joins import join_lookup
from cytolake.operators.normalize import extract_entity_rows, find_new_rows
from cytolake.operators.tuning import TINY_TABLE_SETTING
from cytolake.plans import analyses, dashboard, loading, reports
from cytolake.schema import DOUBLE, LONG, PROJECT, SAMPLE, build_schema
from cytolake.session import create_small_dataframe
from cytolake.sources.inputs import read_cell_counts
from cytolake.sources.scratch import shared_folder, stage
from tests.support import cohort as saved_cohort
from tests.support import line, sample, table, collect_sorted_tuples


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def create_skewed_df(spark):
    """Create a DataFrame in which two thirds of the rows have key 0 and some have a null key."""
    return spark.range(9_000).selectExpr(
        "id", "case when id % 3 > 0 then 0 when id % 90 > 0 then id % 1000 end as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    lookup_df = strained.range(0, 1000, 2).selectExpr("id as key", "-id as value")
    joined_df = join_lookup(
        create_skewed_df(strained), lookup_df, ["key"], how, spread_by="id"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        create_skewed_df(strained).join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_all_partitions(strained):
    joined_df = join_lookup(
        create_skewed_df(strained),
        strained.range(1000).toDF("key"),
        ["key"],
        spread_by="id",
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col("key") == 0))
    )
    # Only the salt table is broadcast, once for each side of the join.
    assert re.findall(r"\w+Join \w+", get_formatted_plan(joined_df)) == [
        "SortMergeJoin Inner",
        *["BroadcastHashJoin LeftOuter"] * 2,
    ]
    assert [
        0 < hot_key_count < 4_000
        for _, hot_key_count in collect_sorted_tuples(partition_counts_df)
    ] == [True] * 3


def test_lookup_is_broadcast_only_when_small(spark):
    def get_join_plan(lookup_size):
        return get_formatted_plan(
            join_lookup(
                create_skewed_df(spark),
                spark.range(lookup_size).toDF("key"),
                ["key"],
                "left",
                spread_by="id",
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "BroadcastHashJoin" not in get_join_plan(10**9)


def test_projects_and_cohorts_are_broadcast_with_auto_broadcast_disabled(
    spark, trial_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TINY_TABLE_SETTING, "20000")
    joins = re.findall(
        r"^\(\d+\) (\w+Join)",
        get_formatted_plan(dashboard.cohort_wide_counts(session, trial_dir)),
        re.MULTILINE,
    )
    assert joins == ["SortMergeJoin", "BroadcastHashJoin", "BroadcastHashJoin"]


def test_small_load_does_not_shuffle_large_table(spark):
    existing_df = spark.range(5_000_000).selectExpr("2 * id as sample_id")
    new_df = find_new_rows(
        get_loadable_rows(table(spark, "cell_counts", map(line, range(4)))),
        existing_df,
        SAMPLE,
    )
    assert "BroadcastHashJoin LeftSemi" in get_formatted_plan(new_df)
    assert collect_sorted_tuples(new_df, "sample_id") == [(1,), (3,)]


def test_project_names_are_deduplicated_before_sorting(spark):
    raw_df = table(
        spark,
        "cell_counts",
        [line(3), line(1, project="prj01"), line(2), line(4, project="prj01")],
    )
    projects_df = extract_entity_rows(get_loadable_rows(raw_df), PROJECT)
    assert (
        re.findall(
            r"^\(\d+\) (Sort|HashAggregate)",
            get_formatted_plan(projects_df),
            re.MULTILINE,
        )[0]
        == "HashAggregate"
    )
    assert collect_sorted_tuples(projects_df) == [(1, "prj01", 1)]


@pytest.mark.parametrize(
    "order",
    [
        lambda: numbering.order_by_id("id"),
        lambda: numbering.order_randomly("id", seed=3),
    ],
)
@pytest.mark.parametrize("ids", ["id - 4500", "xxhash64(id)"])
def test_bucketed_row_numbers_match_partitioned_window(
    strained, monkeypatch, order, ids
):
    monkeypatch.setattr(numbering, "WINDOW_BYTES", 0)
    df = create_skewed_df(strained).selectExpr(f"{ids} as id", "key")
    expected_df = df.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy("key").orderBy(*order().sort_keys)),
    )
    assert collect_sorted_tuples(
        numbering.with_row_numbers(df, ["key"], order()), "id", "key", "row_no"
    ) == collect_sorted_tuples(expected_df)


def test_global_row_numbers_match_unpartitioned_window(strained):
    expected_df = create_skewed_df(strained).withColumn(
        "row_no", F.row_number().over(Window.orderBy("key", "id"))
    )
    assert collect_sorted_tuples(
        numbering.with_global_row_numbers(create_skewed_df(strained), ["key", "id"])
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("top_samples", [0, browsing.MAX_TOP_SAMPLES])
def test_pages_concatenate_to_sorted_table_and_match_page_index(
    spark, monkeypatch, top_samples
):
    monkeypatch.setattr(browsing, "MAX_TOP_SAMPLES", top_samples)
    samples_df = table(spark, "samples", [sample(n**9) for n in (3, -2, 10, 0, 7)])
    pages = [
        get_page(samples_df, page_number, page_size=7).collect()
        for page_number in range(1, 6)
    ]
    assert [len(rows) for rows in pages] == [7, 7, 7, 4, 0]
    assert [row[1:] for rows in pages for row in rows] == [
        tuple(row) for row in compute_sorted_frequencies(samples_df).collect()
    ]
    assert collect_sorted_tuples(build_page_index(samples_df, page_size=7)) == [
        (
            page_number,
            rows[0].position,
            rows[-1].position,
            rows[0].sample,
            rows[-1].sample,
        )
        for page_number, rows in enumerate(pages[:-1], 1)
    ]
    with pytest.raises(ValueError, match="counted from 1"):
        get_page(samples_df, 0)


def test_page_bounds(spark):
    page_requests_df = create_small_dataframe(
        spark,
        [(0, 1), (20, 1), (20, 2), (21, 2)],
        build_schema(sample_count=LONG, page=LONG),
    )
    bounds = [
        row[2:] for row in collect_sorted_tuples(with_page_bounds(page_requests_df))
    ]
    assert bounds == [
        (0, 1, 1, 0),
        (100, 1, 1, 100),
        (100, 1, None, None),
        (105, 2, 101, 105),
    ]


def create_histogram_df(spark, groups):
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    return build_histogram(
        create_small_dataframe(
            spark, rows, build_schema(group=LONG, hundredths=DOUBLE)
        ),
        ["group"],
    )


@pytest.mark.parametrize("method", ["hazen", "linear"])
def test_histogram_quantiles_match_numpy(spark, method):
    rng = Random(0)
    groups = [[rng.randint(-9, 9) for _ in range(size)] for size in range(1, 90)]
    probabilities = {f"p{i}": Fraction(i, 40) for i in (0, 1, 10, 20, 30, 39, 40)}
    actual = [
        row[2:]
        for row in collect_sorted_tuples(
            compute_quantiles(
                create_histogram_df(spark, groups), ["group"], probabilities, method
            )
        )
    ]
    expected = [
        np.quantile(values, [float(p) for p in probabilities.values()], method=method)
        for values in groups
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_box_statistics_match_known_examples(spark):
    # Expected values are (q1, median, q3, lower whisker, upper whisker, outlier count). 12.5 is exactly on the upper fence.
    examples = {
        (5,): (5, 5, 5, 5, 5, 0),
        (1, 3): (1, 2, 3, 1, 3, 0),
        (1, 2, 3, 4): (1.5, 2.5, 3.5, 1, 4, 0),
        (1, 2, 3, 4, 5): (1.75, 3, 4.25, 1, 5, 0),
        (1, 2, 3, 4, 5, 6, 7, 100): (2.5, 4.5, 6.5, 1, 7, 1),
        (1, 2, 3, 4, 5, 6, 7, 12.5): (2.5, 4.5, 6.5, 1, 12.5, 0),
        (1, 1, 1, 1, 101): (1, 1, 26, 1, 26, 1),
    }
    box_stats_df = compute_box_statistics(
        create_histogram_df(spark, [np.multiply(values, 100) for values in examples]),
        ["group"],
    )
    columns = (
        "group",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )
    assert [row[1:] for row in collect_sorted_tuples(box_stats_df, *columns)] == list(
        examples.values()
    )


def test_all_cohort_filters_are_pushed_down(spark, trial_dir):
    cohort = Cohort(
        ["prj1", "prj2"], "melanoma", "miraclib", "yes", "PBMC", 0, (55, 70), "M"
    )
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            get_formatted_plan(cohort.samples(Store(spark, trial_dir).tables())),
        )
    )
    for expected in (
        "prj1,prj2",
        "condition,melanoma",
        "miraclib",
        "response,yes",
        "PBMC",
        "start,0",
        "age,55",
        "sex,M",
    ):
        assert expected in pushed_filters


def test_dashboard_pushes_down_saved_cohort_filters(spark, trial_dir):
    saved_cohorts = [
        saved_cohort(time, condition="melanoma", sample_type="PBMC", time_point=time)
        for time in (0, 7)
    ]
    tagged_df = tag_samples_with_cohorts(
        Store(spark, trial_dir).tables(),
        table(spark, "cohorts", saved_cohorts),
        lambda df: df,
    )
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", get_formatted_plan(tagged_df))
    )
    for expected in (
        "condition,melanoma",
        "sample_type,PBMC",
        "start,0",
        "start,7",
        "age,50",
    ):
        assert expected in pushed_filters


def test_scans_prune_unused_columns(spark, trial_dir):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: .*",
            get_formatted_plan(reports.baseline_subset_mean(spark, trial_dir)),
        )
    )
    assert "b_cell" in read_schemas and not re.search("monocyte|_name", read_schemas)


def test_each_field_is_parsed_only_once(spark, trial_dir):
    raw_df = read_cell_counts(spark, trial_dir)
    assert get_formatted_plan(get_loadable_rows(raw_df)).count("RLIKE") == 10
    assert get_formatted_plan(get_rejected_lines(raw_df)).count("RLIKE") == 5


def test_top_movers_applies_partial_limit_before_shuffle(spark, trial_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_formatted_plan(analyses.top_movers(spark, trial_dir)),
    )


def test_page_fetch_prunes_samples_before_joining_subjects(spark, trial_dir):
    plan = (
        dashboard.cohort_page_rows(spark, trial_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.index("Join Inner, (subject_id") < plan.index("Join LeftSemi")


def test_outlier_selection_does_not_rejoin_subjects(spark, trial_dir):
    assert "subject_id" not in get_formatted_plan(
        reports.melanoma_box_outliers(spark, trial_dir)
    )


def test_appended_rows_are_flagged_without_shuffling_table(spark, trial_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    flagged_df = loading.append_subjects(session, trial_dir)
    assert "hashpartitioning" not in get_formatted_plan(flagged_df)
    assert not any(trial_dir in path for path in flagged_df.inputFiles())


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
