"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Compute PartEnum signatures for every distinct text. Texts that share a signature form a *bucket*.
2. Two texts are a candidate pair if they share at least ``quorum`` small buckets. In a *hot* (oversized)
   bucket, generating all pairs would be quadratic, so each member is paired only with one leader.
3. Verify the candidates on their shingle sets and compute connected components from the resulting edges.
4. Hot buckets may still contain undiscovered edges between components. Find these by prefix filtering
   on the rarest shingles, without ever pairing two members of the same component.

Until verification, texts are identified by a 64-bit hash ``key``. A collision only adds a false positive candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm import partenum
from cytolake.llm.arrays import (
    run_start_mask,
    counts_to_group_ids,
    apply_in_chunks,
    to_list_array,
)
from cytolake.llm.collisions import RecordLayout, find_collisions
from cytolake.llm.frames import digest, filter_by_keys, total, with_struct_fields
from cytolake.operators.graphs import contract_to_stars
from cytolake.operators.joins import join_lookup
from cytolake.sources.scratch import stage

# Buckets with more texts than this are treated as hot.
SMALL_BUCKET = 8
# Size of a set's bitmap sketch, in 64-bit words. Each shingle flips one bit.
SKETCH_WORDS = 8
_SIGNATURE_LAYOUT = RecordLayout((("quorum", "<u4"),), keep_spares=False)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle set holds the 64-bit hashes of the
    text's distinct n-grams of ``shingle_words`` words. A shorter text forms a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> partenum.ShingleSets:
        return partenum.build_shingle_sets(pc.ascii_lower(texts), self.shingle_words)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches a set of ``size`` shingles, given ``overlap`` shared ones."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return (
            F.call_function(
                "div",
                overlap.cast("bigint") * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the document's connected component. Exact duplicates match.
    A text that is null or has no words has an empty shingle set and matches nothing, so its
    ``component_id`` is its own id. Null ids are ignored when taking the minimum, so ``component_id`` is
    null only if every id in the component is null. ``text_key``, the ``xxhash64`` of the text,
    distinguishes rows that share an id. Other columns are ignored.
    """
    set_size_udf = F.arrow_udf(
        lambda texts: apply_in_chunks(
            lambda chunk: pa.array(similarity.sets(chunk).sizes), texts
        ),
        "bigint",
    )
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    doc_stats = stage(
        texts.select(
            "doc_id", "key", _text_digest(), set_size_udf("text").alias("n_shingles")
        )
    )

    candidates, hot_keys = _generate_candidates(
        _build_signature_buckets(
            texts, similarity, total(doc_stats, F.col("n_shingles"))
        )
    )
    sets = stage(
        _build_shingle_sets(
            filter_by_keys(texts, [F.col("key")], candidates.select("key"), "semi"),
            similarity,
        )
    )
    pairs = candidates.selectExpr("key as a", "explode(partners) as b")
    roots = contract_to_stars(stage(_verify(pairs, sets, similarity)))
    if not hot_keys.isEmpty():
        roots = _merge_hot_bucket_components(
            sets.join(hot_keys, "key", "semi"), roots, similarity
        )

    nodes = stage(_with_root(sets.select("node", "digest", "doc_id"), roots))
    min_id_by_root = nodes.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    node_labels = join_lookup(nodes, min_id_by_root, ["root"], spread_by="node").select(
        "digest", "lowest"
    )
    min_id_by_digest = (
        node_labels.union(doc_stats.select("digest", "doc_id"))
        .groupBy("digest")
        .agg(F.min("lowest").alias("lowest"))
    )
    return join_lookup(
        doc_stats, stage(min_id_by_digest), ["digest"], spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "key as text_key",
        "n_shingles",
        "if(n_shingles = 0, doc_id, lowest) as component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the lowest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Rows that tie for that id are treated as one document and are all kept.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    duplicates = stage(
        groups.filter(~F.equal_null("doc_id", "component_id"))
        .select("doc_id", "text_key")
        .distinct()
    )
    return filter_by_keys(
        docs, [F.col("doc_id"), F.xxhash64("text")], duplicates, "anti"
    )


def _build_signature_buckets(
    texts: DataFrame, similarity: SimilarityConfig, total_shingles: int
) -> DataFrame:
    """Return each ``signature`` shared by multiple texts, with each text's ``key`` and the ``quorum`` of its band."""

    def build_signature_records(chunk: pa.RecordBatch) -> np.ndarray:
        distinct_texts = chunk.filter(run_start_mask(chunk["key"].to_numpy()))
        signatures = partenum.compute_signatures(
            similarity.sets(distinct_texts["text"]), similarity.ratio
        )
        keys = distinct_texts["key"].to_numpy().view(np.uint64)
        return _SIGNATURE_LAYOUT.records(
            signatures.values, check=keys[signatures.owners], quorum=signatures.quorums
        )

    expected_records = int(total_shingles * (2 / similarity.ratio - 1.85))
    collisions = find_collisions(
        texts.select("key", "text").sortWithinPartitions("key"),
        build_signature_records,
        _SIGNATURE_LAYOUT,
        expected_records,
    )
    return stage(collisions.selectExpr("key as signature", "`check` as key", "quorum"))


def _generate_candidates(buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidates to verify and the *hot keys*: those in at least ``quorum`` hot buckets.

    A matching pair shares at least ``2 * quorum - 1`` buckets, so either it is a candidate or both its keys are hot.
    """
    bucket_sizes = buckets.groupBy("signature").agg(F.count("*").alias("members"))
    hot_signatures = stage(bucket_sizes.filter(F.col("members") > SMALL_BUCKET))
    flagged_buckets = stage(
        join_lookup(buckets, hot_signatures, ["signature"], "left", spread_by="key")
    )
    hot_buckets = flagged_buckets.filter("members is not null")
    key_stats = hot_buckets.groupBy("key").agg(
        F.expr("sum(members) as company"), F.expr("count(*) >= min(quorum) as joins")
    )
    hot_keys = stage(key_stats.filter("joins").drop("joins"))
    cooccurrences = _pair_within_buckets(
        flagged_buckets.filter("members is null")
    ).union(_pair_with_leaders(hot_buckets, hot_keys))
    return stage(_aggregate_candidate_partners(cooccurrences)), hot_keys.select("key")


def _pair_within_buckets(small_buckets: DataFrame) -> DataFrame:
    """Pair each ``key`` with every ``other`` key in its small buckets, expanding identical buckets only once."""
    bucket_keys = small_buckets.groupBy("signature", "quorum").agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    deduplicated = (
        bucket_keys.groupBy("keys", "quorum")
        .agg(F.count("*").alias("votes"))
        .withColumn("key", F.explode("keys"))
    )
    return deduplicated.selectExpr(
        "key",
        "explode(array_remove(keys, key)) as other",
        "false as crowded",
        "quorum",
        "votes",
    )


def _pair_with_leaders(hot_buckets: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Pair each ``key`` in a hot bucket with the bucket's leader, returned as ``other``.

    The leader is the hot key with the highest ``company``, the total size of the hot buckets it belongs to.
    """
    leader_key = F.max(F.struct("company", "key"))["key"].alias("other")
    leaders = stage(
        hot_buckets.join(hot_keys, "key").groupBy("signature").agg(leader_key)
    )
    with_leader = join_lookup(hot_buckets, leaders, ["signature"], spread_by="key")
    return with_leader.selectExpr(
        "key", "other", "true as crowded", "quorum", "1L as votes"
    )


def _aggregate_candidate_partners(cooccurrences: DataFrame) -> DataFrame:
    """Return one row per ``key`` that is hot or in a candidate pair, with the ``partners`` to verify it against.

    These are the higher keys sharing at least ``quorum`` small buckets with it and, if hot, its most frequent leader.
    """
    pair_counts = cooccurrences.groupBy("key", "other", "crowded").agg(
        F.sum("votes").alias("votes"), F.min("quorum").alias("quorum")
    )
    eligible_pairs = pair_counts.filter("crowded or votes >= quorum")
    per_key = eligible_pairs.groupBy("key").agg(
        F.expr("collect_list(other) filter (where not crowded) as neighbours"),
        F.expr(
            "sum(votes) filter (where crowded) >= min(quorum) filter (where crowded) as in_crowd"
        ),
        F.expr(
            "max_by(other, struct(votes, other)) filter (where crowded and other != key) as leader"
        ),
    )
    partners_sql = "array_union(filter(neighbours, other -> other > key), array(if(in_crowd, leader, null)))"
    return per_key.filter("in_crowd or size(neighbours) > 0").selectExpr(
        "key", f"array_compact({partners_sql}) as partners"
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text.

    The columns are ``key``, ``digest``, the minimum ``doc_id``, ``shingles``, ``sketch`` and a unique ``node`` id.
    """

    def compute_features(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        shingles = sets.shingles.view(np.int64)
        sketches = np.zeros((len(texts), SKETCH_WORDS), np.int64)
        np.bitwise_xor.at(
            sketches,
            (counts_to_group_ids(sets.sizes), (shingles >> 6) % SKETCH_WORDS),
            1 << (shingles & 63),
        )
        fields = [
            to_list_array(sets.sizes, shingles),
            to_list_array(np.full(len(texts), SKETCH_WORDS), sketches.ravel()),
        ]
        return pa.StructArray.from_arrays(fields, ["shingles", "sketch"])

    features_udf = F.arrow_udf(
        lambda texts: apply_in_chunks(compute_features, texts),
        "shingles array<bigint>, sketch array<bigint>",
    )
    distinct_texts = texts.groupBy("key", "text").agg(F.min("doc_id").alias("doc_id"))
    node_id = F.monotonically_increasing_id().alias("node")
    return with_struct_fields(distinct_texts, features_udf("text")).select(
        "key", _text_digest(), "doc_id", "shingles", "sketch", node_id
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return node edges ``a``, ``b`` for the staged key pairs that meet the threshold. Key ``b`` may be skewed."""

    def select_side(side: str) -> DataFrame:
        return sets.selectExpr(
            f"key as {side}", f"node as node_{side}", f"shingles as set_{side}"
        )

    joined = join_lookup(pairs, select_side("b"), ["b"], spread_by="a").join(
        select_side("a"), "a"
    )
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    matches = joined.filter(
        F.size("set_b") <= similarity.largest_partner(F.size("set_a"), overlap)
    )
    return matches.selectExpr("node_a as a", "node_b as b")


def _merge_hot_bucket_components(
    sets: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``roots`` updated with all remaining cross-component edges between hot keys.

    The first shingle that a matching pair shares is in both prefixes (see ``_select_prefix_shingles``),
    and at least one of the two sets is outside that shingle's dominant component. Such *probe* sets are
    first verified against only their best candidates, which merges most of those that have a match. The
    remaining probes are then verified against every set with that shingle that the bounds cannot prune.
    """
    members = stage(_with_root(sets, roots).withColumn("size", F.size("shingles")))
    prefixes = stage(_select_prefix_shingles(members, similarity))

    best_candidates = (
        _find_compatible_sizes(prefixes)
        .filter("root != best.b_root")
        .select("a", "best.b")
        .distinct()
    )
    edges = stage(_verify(stage(best_candidates), members, similarity))
    if not edges.isEmpty():
        roots = contract_to_stars(edges.union(roots))
        for column in ("root", "dominant"):
            merged = join_lookup(
                prefixes,
                roots.toDF(column, "merged"),
                [column],
                "left",
                spread_by="key",
            )
            prefixes = merged.withColumn(column, F.coalesce("merged", column)).drop(
                "merged"
            )
        prefixes = stage(prefixes)

    edges = stage(
        _verify(
            stage(_find_prefix_candidates(prefixes, similarity)), members, similarity
        )
    )
    return roots if edges.isEmpty() else contract_to_stars(edges.union(roots))


def _build_prefix_index(prefixes: DataFrame) -> DataFrame:
    renamed = (
        f"{column} as b_{column}" for column in ("size", "largest", "root", "sketch")
    )
    return prefixes.selectExpr("shingle", "key as b", *renamed)


def _find_compatible_sizes(prefixes: DataFrame) -> DataFrame:
    """For each probe ``a`` and prefix shingle, return the compatible set sizes and the ``best`` candidate per size."""
    best = F.max(F.struct("b_largest", "b", "b_root")).alias("best")
    best_by_size = _build_prefix_index(prefixes).groupBy("shingle", "b_size").agg(best)
    probes = prefixes.filter("root != dominant").withColumnRenamed("key", "a")
    joined = join_lookup(probes, best_by_size, ["shingle"], spread_by="a")
    return joined.filter("b_size <= largest and size <= best.b_largest")


def _find_prefix_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs of probe ``a`` and indexed set ``b`` that pass the prefix, size and bitmap filters.

    The Hamming distance of two sketches is a lower bound on the size of the sets' symmetric difference (Sandes,
    Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2020).
    """
    joined = join_lookup(
        _build_prefix_index(prefixes),
        _find_compatible_sizes(prefixes),
        ["shingle", "b_size"],
        spread_by="b",
    )
    hamming_sql = " + ".join(
        f"bit_count(sketch[{word}] ^ b_sketch[{word}])" for word in range(SKETCH_WORDS)
    )
    max_overlap = F.expr(f"(size + b_size - ({hamming_sql})) div 2")
    size_filtered = joined.filter("root != b_root and size <= b_largest")
    candidates = size_filtered.filter(
        F.col("b_size") <= similarity.largest_partner(F.col("size"), max_overlap)
    )
    return candidates.select("a", "b").distinct()


def _select_prefix_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's prefix: its rarest shingles among those that also occur in another component.

    ``dominant`` is the largest component containing the shingle. If a shingle is the first that a pair
    shares, their overlap is limited to it and the shingles after it. This positional filter bounds the
    partner's size by ``largest`` (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). The prefix ends where too few shingles remain for any match.
    """
    component_sizes = members.groupBy("root").agg(F.count("*").alias("strength"))
    with_component_size = join_lookup(
        members, component_sizes, ["root"], spread_by="key"
    )
    occurrences = with_component_size.selectExpr(
        "root", "strength", "explode(shingles) as shingle"
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.max_by("root", "strength").alias("dominant"),
        (F.min("root") < F.max("root")).alias("crosses"),
    )
    node_shingles = members.selectExpr("node", "explode(shingles) as shingle")
    cross_component = join_lookup(
        node_shingles,
        stage(shingle_stats.filter("crosses")),
        ["shingle"],
        spread_by="node",
    )
    entries = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "dominant"))
    ).alias("entries")
    ranked = (
        cross_component.groupBy("node")
        .agg(entries)
        .join(members.drop("shingles"), "node")
    )

    numerator, denominator = similarity.ratio.as_integer_ratio()
    prefix_length = F.expr(
        f"greatest(0, size(entries) - (size * {numerator}L + {denominator - 1}) div {denominator} + 1)"
    ).cast("int")
    prefixes = ranked.withColumn("shared", F.size("entries")).select(
        "*", F.posexplode(F.slice("entries", 1, prefix_length))
    )
    max_partner_size = similarity.largest_partner(
        F.col("size"), F.col("shared") - F.col("pos")
    )
    return prefixes.select(
        "key",
        "root",
        "size",
        "sketch",
        "col.shingle",
        "col.dominant",
        max_partner_size.alias("largest"),
    )


def _with_root(sets: DataFrame, roots: DataFrame) -> DataFrame:
    return sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _text_digest() -> Column:
    return digest(F.col("text")).alias("digest")
