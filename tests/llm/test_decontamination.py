from __future__ import annotations

import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from cytolake.llm import decontamination
from cytolake.llm.decontamination import OverlapConfig, find_contamination
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    create_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples

COLUMNS = ("doc_id", "contaminated", "n_overlap_tokens", "item_ids")


def create_benchmark_df(spark, items):
    return create_df(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force_overlap(text, items):
    def hash_tokens(raw_text):
        return np.array(
            [
                *map(
                    hash,
                    words(
                        re.sub(
                            f"[{re.escape(string.punctuation)}]",
                            " ",
                            (raw_text or "").lower(),
                        )
                    ),
                )
            ]
        )

    doc_tokens = hash_tokens(text)
    overlap_positions = set()
    matched_ids = []
    for item_id, item_text in items:
        ngram_size = min(13, len(hash_tokens(item_text)))
        if 8 <= ngram_size <= len(doc_tokens):
            mismatches = (
                sliding_window_view(doc_tokens, ngram_size)[:, None]
                != sliding_window_view(hash_tokens(item_text), ngram_size)
            ).sum(2)
            starts = np.flatnonzero((mismatches <= 2 * (ngram_size == 13)).any(1))
            overlap_positions |= {
                start + offset for start in starts for offset in range(ngram_size)
            }
            matched_ids += [item_id] * bool(len(starts) and item_id is not None)
    return bool(overlap_positions), len(overlap_positions), matched_ids


def test_matches_brute_force(strained):
    lengths = (13, 40, 8, 7, 12)
    items = [
        *enumerate(generate_text(f"item {length}", length) for length in lengths),
        (5, generate_text(5, 60, vocabulary=2)),
    ]
    items += [(None, "Él " + generate_text("unnamed", 20)), (6, None), (7, "")]
    texts = [
        replace_words(items[0][1], positions)
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    texts += [
        f"{generate_text(step, step)} {replace_words(items[1][1], range(0, 40, step))} end"
        for step in range(3, 12)
    ]
    texts += [
        f"Quote: “ {text.upper().replace(' ', ', ')}!" for _, text in items if text
    ]
    texts += [
        replace_words(items[4][1], [11]),
        " ".join(words(items[1][1])[:12]),
        *(generate_text(-n, 40, 2) for n in range(1, 20)),
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        *[(None, items[1][1])] * 2,
        (9100, f"{generate_text(0, 60_000)} {items[0][1]}"),
    ]
    result_df = find_contamination(
        create_documents_df(strained, rows), create_benchmark_df(strained, items)
    )
    expected = sort_rows(
        (doc_id, *brute_force_overlap(text, items), "extra") for doc_id, text in rows
    )
    assert collect_sorted_tuples(result_df, *COLUMNS, "seed") == expected


def test_saturated_bloom_filter_preserves_results_and_item_ids_are_deduplicated(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BLOCKS", 1)
    docs_df = create_documents_df(
        spark, [(1, f"a b {generate_text(1, 30)}"), (2, generate_text(2, 30))]
    )
    result_df = find_contamination(
        docs_df,
        create_benchmark_df(
            spark,
            [
                (8, generate_text(1, 30)),
                (5, generate_text(1, 30)),
                (5, generate_text(1, 30)),
            ],
        ),
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == [
        (1, True, 30, [5, 8]),
        (2, False, 0, []),
    ]


def test_reports_all_items_sharing_a_matched_passage(strained):
    passage = generate_text("reading", 60)
    items = [
        (item_id, f"{passage} {generate_text(f'question {item_id}', 20)}")
        for item_id in (3, 4, 9, None)
    ]
    rows = [
        (1, " ".join(words(passage)[10:40])),
        (2, generate_text("question 4", 20)),
        (3, generate_text("question None", 20)),
    ]
    result_df = find_contamination(
        create_documents_df(strained, rows), create_benchmark_df(strained, items)
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == [
        (1, True, 30, [3, 4, 9]),
        (2, True, 20, [4]),
        (3, True, 20, []),
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 30))]
    assert collect_sorted_tuples(
        find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ),
        *COLUMNS,
    ) == [(1, False, 0, [])]
    assert (
        collect_sorted_tuples(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, rows)
            )
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("######",))
