from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from cytolake.llm import bloom, line_dedup
from cytolake.llm.arrays import split_words
from cytolake.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

NOTICE = "All rights to this made-up notice are reserved"
COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows, choose_doc_id):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == choose_doc_id(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def generate_corpus():
    rng = Random(1)
    line_pool = [generate_text(seed, 12) for seed in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
    ]
    formatters = (str, str.upper, " \t{}\r".format, "\u00a0{}".format)
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(4))
        for _ in range(120)
    ]
    hot_key_rows = [
        (200 + i, f"{NOTICE}\n{generate_text(-i, 9)}\n{NOTICE}\n") for i in range(90)
    ]
    return [
        *enumerate(texts),
        *hot_key_rows,
        hot_key_rows[0],
        (None, NOTICE),
        (7, f"{NOTICE}\n" * 30_000),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "broadcast_blocks"), [("first", min, 10**6), ("last", max, -1)]
)
def test_matches_brute_force_with_broadcast_or_joined_bloom_filter(
    strained, monkeypatch, keep, choose, broadcast_blocks
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    result_df = dedup_lines(create_documents_df(strained, generate_corpus()), keep=keep)
    expected = [
        (*row, "extra", "extra")
        for row in brute_force_line_dedup(generate_corpus(), choose)
    ]
    assert collect_sorted_tuples(result_df, *COLUMNS, "row", "_Finding") == sort_rows(
        expected
    )


def test_saturated_bloom_filters_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 10**9)
    assert collect_sorted_tuples(
        dedup_lines(create_documents_df(spark, generate_corpus())), *COLUMNS
    ) == sort_rows(brute_force_line_dedup(generate_corpus(), min))


def test_keeps_lines_repeated_in_fewer_than_five_distinct_documents(spark):
    rows = [(i % 4, f"{NOTICE}\n{NOTICE}") for i in range(9)]
    assert (
        collect_sorted_tuples(
            dedup_lines(create_documents_df(spark, rows)), "n_dropped"
        )
        == [(0,)] * 9
    )


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "PAGE_BLOCKS", 500)
    monkeypatch.setattr(bloom, "MERGE_BLOCKS", 700)
    docs_df = create_documents_df(
        spark, enumerate(f"w{i % 10_000}" for i in range(10_300))
    )
    shape = bloom.BloomShape(2_500)
    blocks = dict(
        collect_sorted_tuples(
            bloom.build_duplicate_filter(
                docs_df, lambda texts: split_words(texts).hashes, shape
            )
        )
    )
    hashes = split_words(
        docs_df.orderBy("doc_id").toArrow()["text"].combine_chunks()
    ).hashes[:10_000]
    in_filter = np.array(
        [blocks.get(block, 0) for block in shape.block(hashes)]
    ) & shape.bits(hashes) == shape.bits(hashes)
    assert in_filter[:300].all() and in_filter[300:].mean() < 0.02


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        collect_sorted_tuples(dedup_lines(create_documents_df(spark, [])), *COLUMNS)
        == []
    )
    with pytest.raises(ValueError, match="two or more"):
        dedup_lines(create_documents_df(spark, []), min_documents=1)
