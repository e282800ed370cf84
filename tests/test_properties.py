"""Property-based tests that check invariants on generated rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytolake.operators.cleaning import get_loadable_rows, get_rejected_lines
from cytolake.operators.frequencies import compute_frequencies
from cytolake.operators.normalize import extract_entity_rows, find_new_rows
from cytolake.operators.summaries import (
    merge_moments,
    compute_population_moments,
    summarize_populations,
    summarize_moments,
)
from cytolake.schema import POPULATIONS, SAMPLE
from tests.by_hand import can_load
from tests.support import line, sample, table, collect_sorted_tuples

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

count_profiles = st.lists(
    st.tuples(*[st.integers(0, 10**7)] * len(POPULATIONS)), min_size=10, max_size=30
)
cells = st.none() | st.text("sbj0123456789+-.e \t\n", max_size=5) | st.text(max_size=3)


def create_samples_df(spark, profiles):
    return table(
        spark,
        "samples",
        [
            sample(sample_id, sample_id % 3, counts)
            for sample_id, counts in enumerate(profiles)
        ],
    )


@property_test_settings
@given(count_profiles)
def test_each_sample_has_five_percentages_summing_to_about_100(spark, profiles):
    rows = compute_frequencies(create_samples_df(spark, profiles)).collect()
    for sample_id, counts in enumerate(profiles):
        percentages = [row.percentage for row in rows if row.sample == sample_id]
        assert len(percentages) == 5
        assert (
            sum(percentages) == pytest.approx(100, abs=0.025)
            if any(counts)
            else percentages == [None] * 5
        )


@property_test_settings
@given(count_profiles)
def test_merged_partial_moments_match_full_summary(spark, profiles):
    samples_df = create_samples_df(spark, profiles)
    merged_df = merge_moments(compute_population_moments(samples_df, ["subject_id"]))
    assert collect_sorted_tuples(summarize_moments(merged_df)) == collect_sorted_tuples(
        summarize_populations(samples_df)
    )


@property_test_settings
@given(st.lists(st.tuples(cells, cells), min_size=30, max_size=60))
def test_every_line_is_either_loaded_or_rejected(spark, raw_values):
    lines = [
        line(row_number, subject=f"sbj1{suffix or ''}", age=age)
        for row_number, (suffix, age) in enumerate(raw_values)
    ]
    raw_df = table(spark, "cell_counts", lines)
    assert collect_sorted_tuples(get_loadable_rows(raw_df), "src_row") == [
        (record["src_row"],) for record in lines if can_load(record)
    ]
    assert collect_sorted_tuples(get_rejected_lines(raw_df), "src_row") == [
        (record["src_row"],) for record in lines if not can_load(record)
    ]


@property_test_settings
@given(st.permutations(range(24)), st.integers(0, 24), st.integers(1, 5))
def test_load_is_independent_of_row_order_and_batch_split(
    spark, row_order, split_row, num_partitions
):
    lines = [line(n, sample=f"sample{n * n % 11}", b_cell=str(n)) for n in row_order]
    loadable_df = get_loadable_rows(
        table(spark, "cell_counts", lines).repartition(num_partitions)
    )
    existing_df = extract_entity_rows(
        loadable_df.filter(f"src_row < {split_row}"), SAMPLE
    )
    loaded_df = existing_df.union(
        find_new_rows(
            loadable_df.filter(f"src_row >= {split_row}"), existing_df, SAMPLE
        )
    )
    assert collect_sorted_tuples(loaded_df, "sample_id", "b_cell") == [
        (0, 0),
        (1, 1),
        (3, 5),
        (4, 2),
        (5, 4),
        (9, 3),
    ]
