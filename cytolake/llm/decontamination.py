"""Detect benchmark contamination in documents, tolerating a few token substitutions.

A *spaced seed* is a mask such as ``##-#``: it hashes the tokens at ``#`` positions and skips those at ``-``
(Ma, Tromp and Li, "PatternHunter", 2002). A family of masks is *lossless* if, wherever the allowed
substitutions fall in a window, some mask placement avoids them all (Kucherov, Noé and Roytberg, "Multiseed
Lossless Filtration", 2005). Every overlap then produces a seed hit, and each hit is verified against its context.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm import bloom
from cytolake.llm.arrays import (
    WHITE_SPACE,
    apply_in_chunks,
    to_list_array,
    mix64,
    split_words,
)
from cytolake.llm.frames import digest, let, row_key, join_findings
from cytolake.operators.joins import join_lookup
from cytolake.sources.scratch import stage

_SEPARATORS = WHITE_SPACE + string.punctuation
_SEEDS_SCHEMA = (
    "array<struct<seed:bigint,first:bigint,context:array<bigint>,n_tokens:bigint>>"
)
# The Bloom filter of benchmark seeds is capped at 64 MB. Overfilling it only raises the false positive rate.
BLOCKS_PER_SEED = 4
MAX_FILTER_BLOCKS = 2**23


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap: ``window`` tokens of an item and a document with at most ``substitutions`` mismatches.

    Texts are lowercased and tokenized on ASCII whitespace and punctuation. A benchmark item shorter
    than the window must match exactly and in full. Items with fewer than ``min_tokens`` tokens are
    ignored, since they would match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#####-#", "#-##---###")
    min_tokens: int = 8

    def __post_init__(self) -> None:
        if not self.narrowest <= self.min_tokens <= self.window:
            raise ValueError(
                "min_tokens must lie between the width of the narrowest mask and the window"
            )
        placements = [
            {shift + pos for pos, symbol in enumerate(mask) if symbol == "#"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def narrowest(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum number of tokens between the start of a window and a seed hit inside it."""
        return self.window - self.narrowest


DEFAULT_OVERLAP = OverlapConfig()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = DEFAULT_OVERLAP
) -> DataFrame:
    """Add ``contaminated``, ``n_overlap_tokens`` and ``item_ids``, given a benchmark with ``item_id`` and ``text``.

    ``n_overlap_tokens`` counts the document tokens covered by any overlap. ``item_ids`` is the sorted
    list of all overlapping items, including items that share the same passage.

    Null or empty texts never match, on either side. An item with a null id still marks a document as
    contaminated but is omitted from ``item_ids``. With an empty benchmark, no document is flagged.
    """
    item_seeds = benchmark.select("item_id", F.inline(_seeds_column(overlap, None)))
    # Deduplicate passages across items, and carry only a digest of their item ids through the join.
    passages = stage(
        item_seeds.filter(F.col("n_tokens") >= overlap.min_tokens)
        .groupBy(
            "seed",
            F.col("context").alias("wanted"),
            F.least("n_tokens", F.lit(overlap.window)).alias("length"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("holders", digest(F.to_json("items")))
    )
    seed_index = passages.drop("items")
    item_lookup = stage(passages.select("holders", "items").distinct())
    doc_seeds = docs.select(
        row_key().alias("row"),
        F.inline(_seeds_column(overlap, _build_bloom_predicate(seed_index))),
    )
    hits = join_lookup(
        stage(doc_seeds.drop("n_tokens")), seed_index, ["seed"], spread_by="row"
    )
    windows = hits.select(
        "row",
        "holders",
        "length",
        F.explode(_verified_window_starts(overlap)).alias("start"),
    ).distinct()
    token_positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    overlaps = windows.groupBy("row").agg(
        F.size(F.array_distinct(token_positions)).alias("tokens"),
        F.collect_set("holders").alias("holders"),
    )
    exploded = stage(overlaps).withColumn("holders", F.explode("holders"))
    matched_items = join_lookup(
        exploded, item_lookup, ["holders"], spread_by="row"
    ).withColumn("item_id", F.explode_outer("items"))
    finding_agg = F.struct(
        F.max("tokens").alias("tokens"), F.collect_set("item_id").alias("items")
    )

    def build_output_fields(finding: Column) -> Column:
        return F.struct(
            finding.isNotNull().alias("contaminated"),
            F.coalesce(finding["tokens"], F.lit(0))
            .cast("bigint")
            .alias("n_overlap_tokens"),
            F.sort_array(F.coalesce(finding["items"], F.array())).alias("item_ids"),
        )

    return join_findings(
        docs,
        stage(matched_items.groupBy("row").agg(finding_agg.alias("finding"))),
        build_output_fields,
    )


def _build_bloom_predicate(seed_index: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of the benchmark seeds and return a membership test to run on executors."""
    shape = bloom.BloomShape(
        min(BLOCKS_PER_SEED * seed_index.count() + 1, MAX_FILTER_BLOCKS)
    )
    broadcast_filter = seed_index.sparkSession.sparkContext.broadcast(
        bloom.build_dense_filter(seed_index, "seed", shape)
    )

    def might_contain(seeds: np.ndarray) -> np.ndarray:
        bits = shape.bits(seeds)
        return broadcast_filter.value[shape.block(seeds)] & bits == bits

    return might_contain


def _seeds_column(
    overlap: OverlapConfig, wanted: Callable[[np.ndarray], np.ndarray] | None
) -> Column:
    return F.arrow_udf(
        lambda texts: apply_in_chunks(
            partial(_extract_seeds, overlap=overlap, wanted=wanted), texts
        ),
        _SEEDS_SCHEMA,
    )("text")


def _extract_seeds(
    texts: pa.Array,
    overlap: OverlapConfig,
    wanted: Callable[[np.ndarray], np.ndarray] | None,
) -> pa.Array:
    """Return the seeds of each text, filtered by the ``wanted`` predicate if one is given.

    ``context`` holds the token hashes from position ``first`` onward, zero-padded outside the text.
    """
    tokens = split_words(pc.utf8_lower(texts), _SEPARATORS)
    hits = []
    for mask_idx, mask in enumerate(overlap.masks):
        seeds = _masked_hashes(tokens.hashes, mask, mask_idx)
        positions = (
            np.arange(len(seeds)) if wanted is None else np.flatnonzero(wanted(seeds))
        )
        text_idx = np.searchsorted(tokens.offsets, positions, side="right") - 1
        in_bounds = positions + len(mask) <= tokens.offsets[text_idx + 1]
        hits.append(
            np.stack([text_idx, positions, seeds[positions].view(np.int64)])[
                :, in_bounds
            ]
        )
    all_hits = np.concatenate(hits, axis=1)
    text_idx, positions, hit_seeds = all_hits[:, np.argsort(all_hits[0], kind="stable")]

    context_positions = positions[:, None] + np.arange(-overlap.reach, overlap.window)
    in_bounds = (context_positions >= tokens.offsets[text_idx, None]) & (
        context_positions < tokens.offsets[text_idx + 1, None]
    )
    context = np.where(
        in_bounds,
        tokens.hashes.view(np.int64).take(context_positions, mode="clip") | 1,
        0,
    )
    fields = {
        "seed": hit_seeds,
        "first": positions - overlap.reach - tokens.offsets[text_idx],
        "context": to_list_array(
            np.full(len(hit_seeds), context_positions.shape[1]), context.ravel()
        ),
        "n_tokens": tokens.counts[text_idx],
    }
    return to_list_array(
        np.bincount(text_idx, minlength=len(texts)),
        pa.record_batch(fields).to_struct_array(),
    )


def _masked_hashes(token_hashes: np.ndarray, mask: str, number: int) -> np.ndarray:
    """Compute the seed hash at every position. The mask's index, ``number``, gives it its own odd multipliers."""
    multipliers = mix64(
        np.arange(len(mask), dtype=np.uint64) + np.uint64(64 * number + 1)
    ) | np.uint64(1)
    sums = np.zeros(max(len(token_hashes) - len(mask) + 1, 0), np.uint64)
    for pos, symbol in enumerate(mask):
        if symbol == "#":
            sums += token_hashes[pos : pos + len(sums)] * multipliers[pos]
    return mix64(sums)


def _verified_window_starts(overlap: OverlapConfig) -> Column:
    """Return the document offsets of the windows around a seed hit that are within the substitution limit."""
    length = F.col("length").cast("int")
    max_mismatches = F.when(length == overlap.window, overlap.substitutions).otherwise(
        0
    )

    def mismatch_penalty(actual: Column, wanted: Column) -> Column:
        return F.when((actual == 0) | (wanted == 0), overlap.window).otherwise(
            (actual != wanted).cast("int")
        )

    def find_window_starts(penalties: Column) -> Column:
        def is_match(shift: Column) -> Column:
            return (
                F.aggregate(
                    F.slice(penalties, shift + 1, length),
                    F.lit(0),
                    lambda acc, x: acc + x,
                )
                <= max_mismatches
            )

        shifts = F.filter(F.sequence(F.lit(0), F.lit(overlap.reach)), is_match)
        return F.transform(shifts, lambda shift: F.col("first") + shift)

    return let(F.zip_with("context", "wanted", mismatch_penalty), find_window_starts)
