"""Large sorts and aggregations are cut into tasks of a bounded number of rows, with the same results."""

from __future__ import annotations

import re

import pandas as pd

from cytolake import Store
from cytolake.jobs import dashboard
from cytolake.plans import quality
from cytolake.schema import SAMPLE
from tests import support
from tests.support import COUNT_COLUMNS, list_data_files, project, sample, subject


def create_store(session, folder, samples, **tables):
    rows = {
        "projects": [project(1)],
        "subjects": [subject(1)],
        "samples": map(sample, range(samples)),
        **tables,
    }
    return Store(session, support.write_data_folder(folder, **rows))


def assert_sorted_in_small_files(folder, samples):
    parts = [pd.read_csv(path) for path in list_data_files(folder)]
    keys = pd.concat(parts)[["sample", "population"]].to_numpy().tolist()
    assert keys == [
        [number, name] for number in range(samples) for name in sorted(COUNT_COLUMNS)
    ]
    assert max(map(len, parts)) <= 30 * len(COUNT_COLUMNS)


def test_downloads_of_overlapping_cohorts_are_sorted_in_small_parts(cramped, tmp_path):
    cohorts = support.table(cramped, "cohorts", map(support.cohort, (1, 2)))
    dashboard.export_downloads(
        create_store(cramped, tmp_path / "store", 150).tables(),
        cohorts,
        f"{tmp_path}/out",
    )
    for number in (1, 2):
        assert_sorted_in_small_files(tmp_path / f"out/cohort_id={number}", 150)


def test_a_merged_file_is_made_of_sorted_runs_and_never_sorted_whole(
    cramped, tmp_path, monkeypatch
):
    store = create_store(cramped, tmp_path, 0)
    plans = []
    draft = Store._draft
    store.append(
        SAMPLE,
        support.table(
            cramped, "samples", [sample(n * 77 % 200) for n in range(200)]
        ).repartition(4),
    )

    def recording(self, entity, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return draft(self, entity, rows)

    monkeypatch.setattr(Store, "_draft", recording)
    store.compact()
    (ids,) = (
        pd.read_parquet(path).sample_id
        for path in list_data_files(store.location(SAMPLE))
    )
    assert sorted(ids) == list(range(200))
    assert (ids.diff() != 1).sum() <= max(10, cramped.sparkContext.defaultParallelism)
    assert plans and not any("Sort" in plan for plan in plans)


def get_max_repartition_count(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def test_spellings_are_gathered_in_small_parts_beside_a_hot_id(cramped, tmp_path):
    lines = [
        *map(support.line, range(100)),
        support.line(100, subject="sbj01", sample="sample07"),
    ]
    found = quality.id_spelling_collisions(
        cramped, create_store(cramped, tmp_path, 100, cell_counts=lines).root
    )
    assert get_max_repartition_count(found) >= 20
    assert support.collect_sorted_tuples(found) == [
        ("sample", 7, 2, "sample7", 1),
        ("subject", 1, 2, "sbj1", 1),
    ]


def test_constraints_are_audited_in_small_parts_beside_a_hot_id(cramped, tmp_path):
    samples = [*map(sample, range(99)), sample(99, 2)]
    lines = map(support.line, range(90, 190))
    found = quality.constraint_audit(
        cramped, support.write_data_folder(tmp_path, samples=samples, cell_counts=lines)
    )
    assert get_max_repartition_count(found) >= 20
    assert support.collect_sorted_tuples(found.where("violations > 0")) == [
        ("staged", "projects", "project_id", "primary_key", 99),
        ("staged", "samples", "sample_id", "primary_key", 10),
        ("staged", "samples", "subject_id", "foreign_key", 1),
        ("staged", "subjects", "subject_id", "primary_key", 99),
        ("stored", "samples", "subject_id", "foreign_key", 100),
    ]
