from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cytolake.llm import collisions, jaccard_join, partenum
from cytolake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    create_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(rows, length=5, percent=80):
    def get_shingles(text):
        tokens = words(ascii_lower(text or ""))
        return {
            tuple(tokens[start : start + length])
            for start in range(max(len(tokens) - length + 1, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in components[a]
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = (
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    )
    return sort_rows(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )


def generate_corpus():
    """Generate successively edited texts that form chains and dense clusters, with many pairs near the threshold."""
    rng = Random(2)
    texts = ["a b", "A  B", "a b c", "É", "é", "a " * 9, "a " * 5, "a " * 4]
    for seed, (length, n_variants) in enumerate(
        [(9, 6), (20, 12), (36, 25), (68, 40), (70, 3), (132, 120), (260, 30)]
    ):
        variants = [generate_text(seed, length)]
        for i in range(n_variants):
            tokens = words(
                replace_words(
                    rng.choice(variants), rng.sample(range(length), i % 4), f"m{i % 9}"
                )
            )
            variants.append(
                " ".join(tokens[: len(tokens) - rng.choice([0, 0, 1, length // 8])])
            )
        texts += variants
    texts += [
        f"{generate_text('stock', 60)} {generate_text(-n, n)}" for n in range(1, 40)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (9100, replace_words(generate_text("long", 120_000), range(0, 9000, 9))),
    ]


def test_matches_brute_force(strained, monkeypatch):
    monkeypatch.setattr(collisions, "BUCKET_BYTES", 40_000)
    assert collect_sorted_tuples(
        find_near_duplicate_groups(create_documents_df(strained, generate_corpus())),
        *COLUMNS,
    ) == brute_force_components(generate_corpus())


def test_matches_brute_force_with_custom_config_and_oversized_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 1)
    rows = [row for row in generate_corpus() if len(row[1] or "") < 10_000]
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, rows),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_components(
        rows, length=3, percent=90
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 10), Fraction(1)])
def test_sets_at_the_threshold_share_enough_signatures(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 300), *range(1, 40), 640, 1030, 5000]:
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        for n_left_only in (0, (union_size - overlap) // 2):
            pair = [hashes[: n_left_only + overlap], hashes[n_left_only:]]
            signatures = partenum.compute_signatures(
                partenum.ShingleSets(np.array([*map(len, pair)]), np.concatenate(pair)),
                threshold,
            )
            is_shared = np.isin(
                signatures.values, signatures.values[signatures.owners == 1]
            ) & (signatures.owners == 0)
            assert is_shared.sum() >= 2 * signatures.quorums[is_shared].max() - 1


def test_large_cluster_verifies_few_candidate_pairs_per_document(spark, monkeypatch):
    candidate_dfs = []
    original_verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    rng = Random(3)
    base_text = generate_text("crowd", 150)
    rows = [
        (
            doc_id,
            replace_words(base_text, rng.sample(range(150), doc_id % 7), f"m{doc_id}-"),
        )
        for doc_id in range(700)
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_groups(create_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_components(rows)
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 3 * len(rows)


def test_keeps_lowest_id_per_group_and_threshold_is_inclusive(spark):
    tokens = words(generate_text(0, 104))
    truncated_rows = [(2, " ".join(tokens[:84])), (3, " ".join(tokens[21:]))]
    rows = [
        (1, " ".join(tokens)),
        *truncated_rows,
        (4, None),
        (5, None),
        (6, "x"),
        (6, "x"),
        (None, "x"),
        (None, "y"),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (6,),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(create_documents_df(spark, []))
        )
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
