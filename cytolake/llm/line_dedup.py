"""Deduplicate boilerplate lines that appear in many documents, such as notices and menus."""

from __future__ import annotations

from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm import bloom
from cytolake.llm.arrays import (
    WHITE_SPACE,
    apply_in_chunks,
    list_lengths,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    span_hashes,
    to_utf8_buffer,
)
from cytolake.llm.frames import (
    ascii_lower,
    let,
    row_key,
    total,
    with_struct_fields,
    join_findings,
)
from cytolake.operators.joins import join_lookup
from cytolake.sources.scratch import stage

# 16 bits per line, which gives a false positive rate of about 1 in 200 unique lines.
LINES_PER_BLOCK = 4
# Broadcast threshold for the duplicate filter, in blocks (64 MB).
MAX_BROADCAST_BLOCKS = 4_000_000


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Drop duplicate lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    Text is split on line feeds. A line's *key* is the line with ASCII whitespace trimmed and A to Z
    lowercased. If a key has at least ``min_chars`` characters and appears in at least ``min_documents``
    documents, its lines are dropped from all but the one with the lowest (``"first"``) or highest id.

    Two Bloom filters (seen once, seen twice) identify candidate duplicates. Only those lines are shuffled,
    and they are grouped by key text, so false positives cost time but never cause a line to be dropped.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count as one
    document, as do all rows with a null id, which are never chosen to retain a duplicate line.
    """
    if min_documents < 2:
        raise ValueError("a line can only be shared by two or more documents")
    keeper_agg = {"first": F.min, "last": F.max}[keep]
    candidates_df = stage(
        _find_candidate_lines(docs.select("doc_id", "text"), min_chars)
    )
    key_docs_df = candidates_df.select("key", "doc_id").distinct()
    key_counts_df = key_docs_df.groupBy("key").agg(
        F.count("*").alias("documents"), keeper_agg("doc_id").alias("keeper")
    )
    duplicate_keys_df = stage(
        key_counts_df.filter(F.col("documents") >= min_documents).drop("documents")
    )
    dropped_df = join_lookup(
        candidates_df, duplicate_keys_df, ["key"], spread_by="row"
    ).filter(~F.equal_null("doc_id", "keeper"))
    return join_findings(
        docs,
        dropped_df.groupBy("row").agg(F.collect_set("line").alias("finding")),
        _remove_lines,
    )


def _find_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``row``, ``doc_id``, ``line`` number and ``key`` of every line that matches the duplicate filter."""
    num_bytes = F.octet_length("text")
    line_count = num_bytes - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    shape = bloom.BloomShape(
        total(docs, F.least(line_count, F.ceil(num_bytes / max(min_chars, 1))))
        // LINES_PER_BLOCK
        + 1
    )
    duplicate_filter_df = stage(
        bloom.build_duplicate_filter(
            docs, lambda texts: _hash_eligible_lines(texts, min_chars).hashes, shape
        )
    )
    probe = (
        _probe_by_broadcast
        if duplicate_filter_df.count() <= MAX_BROADCAST_BLOCKS
        else _probe_by_join
    )

    def build_candidate_keys(lines: Column) -> Column:
        return F.transform(
            "suspected",
            lambda index: F.struct(
                index.alias("line"), _key(lines[index]).alias("key")
            ),
        )

    candidate_docs_df = (
        probe(docs, duplicate_filter_df, shape, min_chars)
        .filter(F.size("suspected") > 0)
        .withColumn("row", row_key())
    )
    return candidate_docs_df.select(
        "row", "doc_id", F.inline(let(_lines(), build_candidate_keys))
    )


def _probe_by_broadcast(
    docs: DataFrame, twice: DataFrame, shape: bloom.BloomShape, min_chars: int
) -> DataFrame:
    """Add candidate line numbers as ``suspected`` by broadcasting the duplicate filter ``twice``."""
    filter_table = twice.toArrow().sort_by("block")
    blocks_and_bits = np.append(
        filter_table["block"].to_numpy(), shape.blocks
    ), np.append(filter_table["bits"].to_numpy(), 0)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(blocks_and_bits)

    def probe(texts: pa.Array) -> pa.Array:
        blocks, bits = broadcast_filter.value
        lines = _hash_eligible_lines(texts, min_chars)
        block_ids = shape.block(lines.hashes)
        bitmasks = shape.bits(lines.hashes)
        indices = np.searchsorted(blocks, block_ids)
        is_match = (blocks[indices] == block_ids) & (
            bits[indices] & bitmasks == bitmasks
        )
        return to_list_array(
            np.diff(counts_to_offsets(is_match)[counts_to_offsets(lines.counts)]),
            lines.numbers[is_match],
        )

    probe_udf = F.arrow_udf(lambda texts: apply_in_chunks(probe, texts), "array<int>")
    return with_struct_fields(docs, F.struct(probe_udf("text").alias("suspected")))


def _probe_by_join(
    docs: DataFrame, twice: DataFrame, shape: bloom.BloomShape, min_chars: int
) -> DataFrame:
    """Add candidate line numbers as ``suspected`` by joining each line's bitmask, without its text, to the filter on ``block``."""

    def build_probes(texts: pa.Array) -> pa.Array:
        lines = _hash_eligible_lines(texts, min_chars)
        fields = [lines.numbers, shape.block(lines.hashes), shape.bits(lines.hashes)]
        return to_list_array(
            lines.counts,
            pa.StructArray.from_arrays(fields, ["line", "block", "wanted"]),
        )

    build_probes_udf = F.arrow_udf(
        lambda texts: apply_in_chunks(build_probes, texts),
        "array<struct<line:int,block:bigint,wanted:bigint>>",
    )
    probes_df = docs.withColumn("row", row_key()).select(
        "row", F.inline(build_probes_udf("text"))
    )
    matches_df = join_lookup(probes_df, twice, ["block"], spread_by="row").filter(
        "bits & wanted = wanted"
    )
    findings_df = matches_df.groupBy("row").agg(F.collect_set("line").alias("finding"))
    return join_findings(
        docs,
        findings_df,
        lambda line_numbers: F.struct(line_numbers.alias("suspected")),
    )


class _HashedLines(NamedTuple):
    counts: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray


def _hash_eligible_lines(texts: pa.Array, min_chars: int) -> _HashedLines:
    """Return per-text counts, line numbers and key hashes for lines whose key has at least ``min_chars`` characters."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_counts = list_lengths(lines)
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    data, offsets = to_utf8_buffer(keys)
    return _HashedLines(
        np.diff(np.searchsorted(eligible_indices, counts_to_offsets(line_counts))),
        concat_ranges(0, line_counts)[eligible_indices].astype(np.int32),
        span_hashes(data, offsets[eligible_indices], offsets[eligible_indices + 1]),
    )


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _remove_lines(dropped: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        deduplicated_text = F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )
        return F.struct(
            F.when(dropped.isNull(), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0))
            .cast("bigint")
            .alias("n_dropped"),
        )

    return let(_lines(), rebuild_text)
