"""Tests for nearest-neighbour search, connected components and swap detection against brute force or ground truth."""

from __future__ import annotations

from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cytolake import Store
from cytolake.models import swaps
from cytolake.models.components import LOG_RATIOS
from cytolake.models.swaps import detect_swaps
from cytolake.operators.graphs import connected_components
from cytolake.operators.neighbors import find_similar_subjects, find_nearest_neighbors
from cytolake.plans import modelling, quality
from cytolake.schema import LONG, SUBJECT, build_schema
from cytolake.session import create_small_dataframe
from tests.support import (
    COUNT_COLUMNS,
    query_to_pandas,
    to_pandas,
    sample,
    subject,
    table,
    collect_sorted_tuples,
)


def compute_pairwise_distances(coords):
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in coords.T))
    np.fill_diagonal(distances, np.inf)
    return distances


def test_similar_subjects_match_brute_force(case):
    cells = query_to_pandas(
        case[1], "SELECT subject_id, population, share FROM baseline_cells"
    )
    shares = cells.pivot(index="subject_id", columns="population", values="share")[
        COUNT_COLUMNS
    ]
    distances = compute_pairwise_distances(shares.to_numpy())
    actual = to_pandas(modelling.similar_subjects(*case)).sort_values(
        ["subject_id", "distance", "neighbor_id"]
    )
    assert actual.position.tolist() == [1, 2, 3, 4, 5] * len(shares)
    assert not actual.duplicated(["subject_id", "neighbor_id"]).any()
    pair_distances = distances[
        shares.index.get_indexer(actual.subject_id),
        shares.index.get_indexer(actual.neighbor_id),
    ]
    np.testing.assert_allclose(actual.distance, pair_distances, rtol=1e-12)
    np.testing.assert_allclose(
        actual.distance, np.sort(distances)[:, :5].ravel(), rtol=1e-12
    )


@pytest.mark.parametrize(
    ("count", "max_cells"), [(1, 2**15), (4, 2**15), (1500, 2**15), (300, 4)]
)
def test_neighbor_ties_are_broken_by_lowest_id_across_cells(
    spark, monkeypatch, count, max_cells
):
    monkeypatch.setattr("cytolake.operators.neighbors.MAX_CELLS", max_cells)
    coords = np.random.default_rng(0).integers(-9, 9, (count, 3)).astype(float) ** 3
    coords[::3] = 0
    profiles = spark.createDataFrame(
        pd.DataFrame(coords, columns=list("xyz")).assign(subject_id=range(count))
    )
    expected = np.argsort(compute_pairwise_distances(coords), kind="stable")[
        :, : min(5, count - 1)
    ]
    actual = collect_sorted_tuples(
        find_similar_subjects(profiles, list("xyz"), cell_points=40)
    )
    assert [row[2] for row in actual] == expected.ravel().tolist()


@pytest.mark.parametrize("point_count", [2, 800])
def test_nearest_neighbors_of_distant_queries_match_brute_force(spark, point_count):
    rng, axes = np.random.default_rng(0), list("xyz")
    query_coords = rng.normal(50, 1, (800, 3))
    point_coords = rng.normal(0, 1, (point_count, 3))
    queries = spark.createDataFrame(
        pd.DataFrame(query_coords, columns=axes).reset_index(names="query_id")
    )
    points = spark.createDataFrame(
        pd.DataFrame(point_coords, columns=axes).reset_index(names="point_id")
    )
    actual = collect_sorted_tuples(
        find_nearest_neighbors(queries, points, axes, k=3, cell_points=100),
        "query_id",
        "nearest.point_id",
    )
    assert [row[1] for row in actual] == np.argsort(
        np.linalg.norm(query_coords[:, None] - point_coords, axis=2)
    )[:, :3].tolist()


def test_connected_components_handle_long_chains_a_hub_and_random_edges(
    strained, monkeypatch
):
    monkeypatch.setattr("cytolake.operators.graphs.LINKS_PER_TASK", 7)
    rng = Random(0)
    shuffled = rng.sample(range(1000, 1150), 150)
    edges = [
        *((node, node + 1) for node in range(-150, -1)),
        *zip(shuffled, shuffled[1:]),
        *((2500, node) for node in range(2400, 2600)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(150)),
    ]
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    actual = connected_components(
        create_small_dataframe(
            strained, rng.sample(edges, len(edges)), build_schema(a=LONG, b=LONG)
        )
    )
    assert collect_sorted_tuples(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_detects_injected_swaps_and_ignores_other_anomalies(spark):
    rng = np.random.default_rng(0)
    profiles = rng.normal(9, 0.6, (60, 5))
    type_effect = {"PBMC": 0, "WB": np.array([-1, 0, 0, 1, 0.5])}
    samples = {}
    for subject_id, profile in enumerate(profiles):
        for visit, sample_type in enumerate(["PBMC", "PBMC", "PBMC", "WB"]):
            counts = np.exp(profile + type_effect[sample_type] + rng.normal(0, 0.03, 5))
            samples[subject_id, visit] = sample(
                10 * subject_id + visit, subject_id, counts, 7 * visit, sample_type
            )
    samples[1, 0]["subject_id"], samples[2, 1]["subject_id"] = 2, 1
    samples[3, 3]["subject_id"] = 4
    samples[5, 2] |= {name: samples[6, 0][name] for name in COUNT_COLUMNS}
    samples[7, 0]["sample_type"] = "WB"
    samples[8, 1]["nk_cell"] *= 10
    # Subject 9 has two samples, one of them swapped. Subject 11 has only one, and one of subject 12's has a null count.
    samples[9, 0]["subject_id"], samples[10, 0]["subject_id"] = 10, 9
    for key in ((9, 2), (9, 3), (11, 1), (11, 2), (11, 3)):
        del samples[key]
    samples[12, 0]["b_cell"] = None

    actual = detect_swaps(
        table(spark, "samples", samples.values()),
        table(spark, "subjects", map(subject, range(60))),
    )
    assert collect_sorted_tuples(
        actual, "sample_id", "subject_id", "owner_id", "evidence"
    ) == [
        (10, 2, 1, "mutual"),
        (21, 1, 2, "mutual"),
        (33, 4, 3, "profile"),
        (52, 5, 6, "identical_counts"),
        (90, 10, 9, "mutual"),
        (91, 9, None, "no_owner"),
        (100, 9, 10, "mutual"),
        (110, 11, None, "unscored"),
        (120, 12, None, "unscored"),
    ]


def assert_owners_match_brute_force(actual, samples, owner_ids, misfits, gains):
    """Assert that the proposed owners, misfits and confidences match a brute-force computation.

    ``misfits`` and ``gains`` have one row per sample and one column per candidate.
    """
    is_eligible = (owner_ids != samples[["subject_id"]].to_numpy()) & (
        misfits < samples[["own_misfit"]].to_numpy()
    )
    odds = pd.DataFrame(np.exp(gains / 2) * is_eligible).T.groupby(owner_ids).sum()
    expected = samples[["sample_id"]].assign(
        owner_id=odds.idxmax(),
        owner_misfit=np.where(
            owner_ids == odds.idxmax().to_numpy()[:, None], misfits, np.inf
        ).min(1),
        confidence=odds.max() / (1 + odds.sum()),
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(actual, *expected.columns),
        expected.query("confidence > 0.5"),
        rtol=1e-9,
    )
    assert 0 < (expected.confidence > 0.5).sum() < len(expected)


@pytest.mark.parametrize("cell_points", [None, 40])
def test_pairwise_swaps_score_all_candidates_with_skewed_subject_id(
    strained, monkeypatch, cell_points
):
    if cell_points:
        monkeypatch.setattr(
            swaps, "RadiusSearch", partial(swaps.RadiusSearch, cell_points=cell_points)
        )
        monkeypatch.setattr("cytolake.operators.neighbors.MAX_CELLS", 4)
        monkeypatch.setattr("cytolake.operators.neighbors.PAIRS_AT_ONCE", 1000)
    rng = np.random.default_rng(0)
    ids = np.arange(300)
    coords = rng.normal(0, 0.8, (300, 10))
    doubt_scores = rng.uniform(20, 24, 300)
    owner_ids = np.where(ids % 2, -1, ids // 4)
    suspects = pd.DataFrame(
        coords, columns=[*LOG_RATIOS, *(f"others_{axis}" for axis in LOG_RATIOS)]
    ).assign(
        sample_id=ids,
        subject_id=owner_ids,
        scale=1.5,
        own_misfit=rng.uniform(1, 8, 300),
        doubt=doubt_scores,
    )
    misfits = ((coords[:, None] - np.roll(coords, 5, axis=1)) ** 2).sum(2) / 1.5
    gains = doubt_scores[:, None] + doubt_scores - misfits - swaps.EXCHANGE_PENALTY
    actual = swaps._find_pairwise_swaps(strained.createDataFrame(suspects))
    assert_owners_match_brute_force(actual, suspects, owner_ids, misfits / 2, gains)


def test_many_distant_centroids_outweigh_the_nearest_match(strained):
    directions = np.random.default_rng(0).normal(size=(200, 5))
    distant_coords = 3 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    query_coords = np.array([[0.0] * 5, [50.0] * 5])
    coords = np.vstack([query_coords + 0.1, distant_coords])
    owner_ids = np.arange(202)
    centroids = pd.DataFrame(
        coords, columns=[f"centre_{axis}" for axis in LOG_RATIOS]
    ).assign(subject_id=owner_ids)
    suspects = pd.DataFrame(query_coords, columns=LOG_RATIOS).assign(
        sample_id=[1, 2], subject_id=9, scale=1.0, own_misfit=40
    )
    misfits = ((query_coords[:, None] - coords) ** 2).sum(2)
    actual = swaps._match_to_centroids(
        strained.createDataFrame(suspects), strained.createDataFrame(centroids)
    )
    assert_owners_match_brute_force(
        actual, suspects, owner_ids, misfits, swaps.BORDERLINE_THRESHOLD - misfits
    )


def test_samples_in_a_dense_cluster_skip_the_radius_search(spark, monkeypatch):
    searched_ids = []
    original_summarise = swaps.RadiusSearch.summarise

    def spy_summarise(search, queries, summary, schema):
        searched_ids.extend(
            collect_sorted_tuples(queries.where("reach > 0"), "query_id")
        )
        return original_summarise(search, queries, summary, schema)

    monkeypatch.setattr(swaps.RadiusSearch, "summarise", spy_summarise)
    coords = np.vstack(
        [[50.0] * 5, np.random.default_rng(0).normal(0, 0.01, (1000, 5))]
    )
    centroids = pd.DataFrame(
        coords, columns=[f"centre_{axis}" for axis in LOG_RATIOS]
    ).reset_index(names="subject_id")
    suspects = pd.DataFrame(coords[:20], columns=LOG_RATIOS).reset_index(
        names="sample_id"
    )
    suspects = suspects.assign(subject_id=-1, scale=1.0, own_misfit=40)
    actual = swaps._match_to_centroids(
        spark.createDataFrame(suspects), spark.createDataFrame(centroids)
    )
    assert collect_sorted_tuples(actual, "sample_id", "owner_id") == [(0, 0)]
    assert set(searched_ids) == {(0,)}


def test_detects_most_injected_swaps_and_their_owners_in_realistic_data(
    spark, trial_dir
):
    samples = query_to_pandas(trial_dir, "SELECT * FROM samples ORDER BY sample_id")
    swap_indices = np.random.default_rng(0).choice(len(samples), 200, replace=False)
    true_owners = samples.iloc[swap_indices].set_index("sample_id").subject_id.copy()
    samples.loc[swap_indices, "subject_id"] = true_owners.to_numpy()[::-1]
    swapped_df = spark.createDataFrame(pa.Table.from_pandas(samples))
    detected = to_pandas(
        detect_swaps(swapped_df, Store(spark, trial_dir).read(SUBJECT))
    ).query("evidence != 'unscored'")
    is_correct = detected.owner_id == detected.sample_id.map(true_owners)
    assert (
        detected.sample_id.isin(true_owners.index).sum() >= 120
        and is_correct.sum() >= 75
        and len(detected) < 300
    )


def test_swap_proposals_are_rare_and_reference_another_existing_subject(case):
    proposals, subjects = to_pandas(
        quality.sample_swap_detection(*case)
    ), query_to_pandas(case[1], "SELECT subject_id FROM subjects")
    assert proposals.sample_id.is_unique and proposals.evidence.isin(
        ["no_owner", "unscored"]
    ).equals(proposals.owner_id.isna())
    proposals = proposals.dropna(subset="owner_id")
    assert (
        len(proposals) < len(subjects) / 4 and proposals.confidence.between(0, 1).all()
    )
    assert (
        proposals.owner_id.isin(subjects.subject_id).all()
        and (proposals.owner_id != proposals.subject_id).all()
    )
    assert (proposals.owner_misfit < proposals.own_misfit).all()
