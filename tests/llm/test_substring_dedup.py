from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytolake.llm import collisions
from cytolake.llm.arrays import mix64, split_words
from cytolake.llm.recompression import compute_anchors
from cytolake.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples


def brute_force_substring_dedup(rows, window):
    def get_ngrams(tokens):
        return [
            " ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words(text)))
    for doc_id, text in rows:
        tokens = words(text)
        duplicate_starts = (
            i for i, ngram in enumerate(get_ngrams(tokens)) if counts[ngram] > 1
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed_positions), [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]


def generate_corpus():
    rng = Random(4)
    source_words = words(generate_text("source", 900))
    texts = [generate_text(i, 400, vocabulary=2) for i in range(6)]
    for i in range(70):
        start = rng.randrange(800)
        excerpt = "\n".join(
            source_words[start : start + rng.choice([6, 20, 34, 35, 36, 60])]
        )
        texts.append(f"{generate_text(i, i % 9)} {excerpt} {generate_text(-i, i % 5)}")
    texts += [
        f"{generate_text(i, 3)} {generate_text('hot', 40)} {generate_text(i / 7, 3)}"
        for i in range(60)
    ]
    texts += [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "c d e " * 40,
        "f " * 20 + "g " * 30,
        "f " * 25 + "g " * 15,
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9100, replace_words(generate_text("long", 50_000), range(0, 50_000, 36))),
    ]


@pytest.mark.parametrize("window", [35, 6])
def test_matches_brute_force(strained, monkeypatch, window):
    monkeypatch.setattr(collisions, "BUCKET_BYTES", 20_000)
    result_df = dedup_substrings(
        create_documents_df(strained, generate_corpus()), window=window
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words(row.text))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_substring_dedup(generate_corpus(), window)
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, " é\n\na b c\tmid a b c\n"), (2, "a b c"), (3, "A b c"), (4, None)]
    result_df = dedup_substrings(create_documents_df(spark, rows), window=3)
    assert collect_sorted_tuples(result_df, "doc_id", "text", "removed", "first") == [
        (1, " é\n\nmid ", [(1, 4), (5, 8)], "extra"),
        (2, "", [(0, 3)], "extra"),
        (3, "A b c", [], "extra"),
        (4, None, [], "extra"),
    ]


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 50), st.sampled_from([2, 3, 50]))
def test_window_anchor_is_independent_of_context(data, window, vocab_size):
    def draw_tokens(min_size, max_size):
        return data.draw(
            st.lists(st.integers(1, vocab_size), min_size=min_size, max_size=max_size)
        )

    ngram = draw_tokens(window, window)
    prefix = draw_tokens(0, 20)
    suffix = draw_tokens(0, 20)
    ngram_hashes, context_hashes = (
        mix64(np.array(tokens, np.uint64))
        for tokens in (ngram, prefix + ngram + suffix)
    )
    assert (
        compute_anchors(ngram_hashes, window).name[0]
        == compute_anchors(context_hashes, window).name[len(prefix)]
    )


def test_adjacent_windows_share_anchors():
    assert (
        len(set(compute_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 35).number))
        < 2_500
    )


def test_hot_key_records_are_balanced_across_partitions(strained):
    layout = collisions.RecordLayout((), keep_spares=True)
    texts_df = create_documents_df(strained, [(1, "same " * 9_000)]).select("text")
    collisions_df = collisions.find_collisions(
        texts_df,
        lambda batch: layout.records(split_words(batch["text"]).hashes),
        layout,
        0,
    )
    partition_counts_df = collisions_df.groupBy(F.spark_partition_id()).agg(
        F.count_if("twinned")
    )
    assert [
        2_900 < count < 3_100 for _, count in collect_sorted_tuples(partition_counts_df)
    ] == [True] * 3


def test_finds_all_collisions_regardless_of_partitioning(strained):
    layout = collisions.RecordLayout((), keep_spares=True)
    rng = Random(5)
    pairs = [(rng.randrange(300), rng.randrange(2)) for _ in range(900)]

    def build_records(batch):
        key, check = np.array(
            [text.split() for text in batch["text"].to_pylist()], np.uint64
        ).T
        return layout.records(key, check=check)

    texts_df = create_documents_df(
        strained, enumerate(f"{key} {check}" for key, check in pairs)
    ).select("text")
    collisions_df = collisions.find_collisions(
        texts_df, build_records, layout, 0
    ).filter("not spare")
    conflicts = {(key, check) for key, check in pairs if (key, 1 - check) in pairs}
    duplicates = {pair for pair, count in Counter(pairs).items() if count > 1}
    assert (
        set(collect_sorted_tuples(collisions_df.filter("rivalled"), "key", "check"))
        == conflicts
    )
    assert (
        duplicates - conflicts
        <= set(collect_sorted_tuples(collisions_df.filter("twinned"), "key", "check"))
        <= duplicates
    )


def test_empty_table(spark):
    assert collect_sorted_tuples(dedup_substrings(create_documents_df(spark, []))) == []
