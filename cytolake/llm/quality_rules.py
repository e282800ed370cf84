"""Classify document quality with two fixed rules and a learned decision list, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm.decision_lists import DecisionList, learn_decision_list
from cytolake.llm.frames import let, with_struct_fields
from cytolake.llm.text_statistics import COUNT_FIELDS, FEATURES, text_statistics
from cytolake.sources.scratch import staging

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_PRUNING_FOLDS = 3


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_labels: int = 20_000
) -> DecisionList:
    """Learn rejection rules from ``labels``, which has ``doc_id`` and ``quality`` (0 bad, 1 good) columns.

    At most ``max_labels`` labelled ids are sampled by hash, which also bounds the broadcast size.
    Documents that fail the fixed rules are excluded, since the decision list is never applied to them.

    Labels containing nulls, ids with conflicting labels and ids with no matching document are ignored.
    Duplicate ids count once. With no usable labels, the decision list is empty and rejects nothing.
    """
    labels_by_doc = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).groupBy("doc_id")
    doc_labels_df = labels_by_doc.agg(
        F.expr("max(quality) = 0 as bad"),
        F.expr("min(quality) = max(quality) as agreed"),
    )
    sampled_labels_df = (
        doc_labels_df.filter("agreed")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    features_df = with_struct_fields(
        labelled_df, text_statistics(F.col("text"), FEATURES)
    )
    eligible_df = features_df.filter(~_fails_fixed_rules(F.struct(*COUNT_FIELDS)))
    examples_df = eligible_df.groupBy("doc_id", "bad").agg(
        F.min(F.struct(*FEATURES)).alias("features")
    )
    is_held_out = F.pmod(F.hash("doc_id"), _PRUNING_FOLDS) == 0
    with staging(docs.sparkSession) as stage:
        return learn_decision_list(
            stage(examples_df.withColumn("held_out", is_held_out))
        )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``text_statistics`` counts, ``base_failed``, ``kept`` and ``rule``, without a shuffle.

    ``base_failed`` is true if a document has fewer than 50 words or more than half of them are in repeated
    trigrams; this includes null and empty texts. Any other document is kept unless it matches one of
    the ``rules``, in which case ``rule`` describes the first match.
    """

    def evaluate_rules(statistics: Column) -> Column:
        base_failed = _fails_fixed_rules(statistics)
        matched_rule = F.when(~base_failed, rules.first_match(statistics))
        count_cols = (statistics[name].alias(name) for name in COUNT_FIELDS)
        is_kept = ~base_failed & matched_rule.isNull()
        return F.struct(
            *count_cols,
            base_failed.alias("base_failed"),
            is_kept.alias("kept"),
            matched_rule.alias("rule"),
        )

    return with_struct_fields(
        docs, let(text_statistics(F.col("text"), rules.features), evaluate_rules)
    )


def _fails_fixed_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
