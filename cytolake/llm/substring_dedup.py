"""Remove long passages that occur more than once in a corpus."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm import recompression
from cytolake.llm.arrays import (
    TokenizedTexts,
    from_utf8_buffer,
    run_start_mask,
    range_coverage_mask,
    counts_to_group_ids,
    apply_in_chunks,
    list_lengths,
    to_list_array,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    split_words,
    to_utf8_buffer,
)
from cytolake.llm.collisions import RecordLayout, find_collisions
from cytolake.llm.frames import DIGEST_BYTES, row_key, total, join_findings
from cytolake.sources.scratch import stage

# A span is ``count`` consecutive windows of one document, starting at word index ``first``.
_SPAN_LAYOUT = RecordLayout(
    (("row", f"V{DIGEST_BYTES}"), ("count", "<u2"), ("first", ">u4")), keep_spares=True
)
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"
# Rough estimates, used only to size the shuffle.
_BYTES_PER_WORD = 6
_STRETCHES_PER_WINDOW_LENGTH = 4


def dedup_substrings(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including those within one document, along with each word's trailing whitespace. Adds ``n_words``
    (before removal), ``n_removed``, and ``removed``, the half-open ranges of removed word indices.

    Recompression assigns every window an anchor symbol, and the windows that share one form a *span*.
    The first pass shuffles only spans, about one per ten words. A span with a unique anchor contains no
    duplicates, and a span that occurs twice in full contains only duplicates. The second pass compares
    the rest, mostly the boundaries of duplicated passages, window by window. Two passages are considered
    equal if both their anchor names and a hash of all their words match, 128 bits in total.

    A null text has no words and stays null. Every row counts as an occurrence, so duplicate rows have
    their words removed too.
    """
    if not 1 <= window <= recompression.MAX_WINDOW:
        raise ValueError(f"a window has 1 to {recompression.MAX_WINDOW} words")
    texts = docs.select("doc_id", "text").withColumn("row", row_key())
    estimated_spans = (
        total(docs, F.octet_length("text"))
        * _STRETCHES_PER_WINDOW_LENGTH
        // (_BYTES_PER_WORD * window)
    )
    span_collisions = find_collisions(
        texts.sortWithinPartitions("row"),
        partial(_build_span_records, window=window),
        _SPAN_LAYOUT,
        estimated_spans,
    )
    is_unresolved = F.col("rivalled") & ~F.col("spare")
    spans = stage(
        span_collisions.select(
            "row",
            "first",
            "count",
            "twinned",
            F.when(is_unresolved, F.col("key")).alias("anchor"),
        )
    )

    unresolved_spans = spans.filter("anchor is not null")
    span_list = F.sort_array(F.collect_set(F.struct("first", "count", "anchor")))
    unresolved_by_row = unresolved_spans.groupBy("row").agg(span_list.alias("open"))
    candidate_texts = texts.join(unresolved_by_row, "row").sortWithinPartitions("row")
    window_collisions = find_collisions(
        candidate_texts,
        partial(_build_window_records, window=window),
        _SPAN_LAYOUT,
        total(unresolved_spans, F.col("count")),
    )

    duplicates = (
        spans.drop("anchor")
        .union(window_collisions.select("row", "first", "count", "twinned"))
        .filter("twinned")
    )
    findings = duplicates.groupBy("row").agg(
        F.collect_set(F.struct("first", "count")).alias("finding")
    )
    remove_spans_udf = F.arrow_udf(
        lambda texts, repeated: apply_in_chunks(
            partial(_remove_repeated_spans, window=window), texts, repeated
        ),
        _RESULT_SCHEMA,
    )
    return join_findings(
        docs, findings, lambda repeated: remove_spans_udf("text", repeated)
    )


def _build_span_records(chunk: pa.RecordBatch, window: int) -> np.ndarray:
    """Build one record per span, keyed by its anchor, with the sum of its window hashes as ``check``."""
    words = split_words(chunk["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    doc_idx = counts_to_group_ids(window_counts)
    anchors = recompression.compute_anchors(words.hashes, window)
    span_starts = np.flatnonzero(run_start_mask(anchors.number[window_starts]))
    return _SPAN_LAYOUT.records(
        anchors.name[window_starts[span_starts]],
        check=np.add.reduceat(
            ngram_hashes(words.hashes, window)[window_starts], span_starts
        ),
        row=_row_keys(chunk)[doc_idx[span_starts]],
        first=window_starts[span_starts] - words.offsets[doc_idx[span_starts]],
        count=np.diff(span_starts, append=len(window_starts)),
    )


def _build_window_records(chunk: pa.RecordBatch, window: int) -> np.ndarray:
    """Build one record per window of the unresolved (``open``) spans, keyed by its hash, with its anchor as ``check``."""
    words = split_words(chunk["text"])
    first, count, anchor = (
        field.to_numpy() for field in chunk["open"].flatten().flatten()
    )
    doc_idx = np.repeat(counts_to_group_ids(list_lengths(chunk["open"])), count)
    positions = concat_ranges(first, count)
    return _SPAN_LAYOUT.records(
        ngram_hashes(words.hashes, window)[words.offsets[doc_idx] + positions],
        check=np.repeat(anchor, count).view(np.uint64),
        row=_row_keys(chunk)[doc_idx],
        first=positions,
        count=1,
    )


def _row_keys(chunk: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(to_utf8_buffer(chunk["row"])[0], f"V{DIGEST_BYTES}")


def _remove_repeated_spans(
    texts: pa.Array, repeated: pa.Array, window: int
) -> pa.Array:
    words = split_words(texts)
    first, count = (field.to_numpy() for field in repeated.flatten().flatten())
    span_starts = np.repeat(words.offsets[:-1], list_lengths(repeated)) + first
    doc_idx, start, end = _mask_to_ranges(
        range_coverage_mask(
            len(words.hashes), span_starts, span_starts + count + window - 1
        ),
        words,
    )

    data, offsets = to_utf8_buffer(texts)
    byte_start = words.byte_starts[start]
    byte_count = (
        np.minimum(np.append(words.byte_starts, len(data))[end], offsets[doc_idx + 1])
        - byte_start
    )
    ranges_per_doc = np.bincount(doc_idx, minlength=len(texts))
    remaining_bytes = np.delete(
        np.frombuffer(data, np.uint8), concat_ranges(byte_start, byte_count)
    )
    deduped_texts = from_utf8_buffer(
        remaining_bytes,
        offsets - counts_to_offsets(byte_count)[counts_to_offsets(ranges_per_doc)],
    ).cast(texts.type)
    removed_ranges = pa.StructArray.from_arrays(
        [start - words.offsets[doc_idx], end - words.offsets[doc_idx]], ["start", "end"]
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), deduped_texts, texts),
        "n_words": words.counts,
        "n_removed": np.diff(
            counts_to_offsets(end - start)[counts_to_offsets(ranges_per_doc)]
        ),
        "removed": to_list_array(ranges_per_doc, removed_ranges),
    }
    return pa.record_batch(fields).to_struct_array()


def _mask_to_ranges(
    mask: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal run of masked words, split at text boundaries."""
    boundaries = np.union1d(np.flatnonzero(run_start_mask(mask)), words.offsets)
    is_masked = mask[boundaries[:-1]]
    start = boundaries[:-1][is_masked]
    end = boundaries[1:][is_masked]
    return np.searchsorted(words.offsets, start, side="right") - 1, start, end
