from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cytolake.llm.decision_lists import Condition, DecisionList, learn_decision_list
from cytolake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from cytolake.llm.queries import read_table
from cytolake.llm.text_statistics import COUNT_FIELDS, FEATURES
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples


def compute_expected_quality(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
        not base_failed,
    )


def test_counts_and_base_rules_match_brute_force(spark):
    texts = [generate_text(n, n, vocabulary=2 + n % 9) for n in range(80)]
    texts += [
        f"{generate_text(1, 25)} {generate_text(2, n_filler)} {generate_text(1, 25)}"
        for n_filler in (49, 50)
    ]
    texts += [
        "a\n \n \na\na \n\na\r\n",
        "#*$%&|<>é!\v😀\f\x1c\x85",
        "a a a",
        "a a a a",
        generate_text(3, 200_000, 40),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = apply_quality_rules(create_documents_df(spark, rows), DecisionList())
    expected = sort_rows(
        (doc_id, *compute_expected_quality(text), "extra") for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", *COUNT_FIELDS, "base_failed", "kept", "_fields"
        )
        == expected
    )


def test_reports_first_matching_rule_without_python_udf_or_shuffle(spark):
    high_capital_share = Condition("capital_share", True, 0.1)
    high_word_count = Condition("words", True, 100)
    unsatisfiable_rule = tuple(Condition(feature, False, -1) for feature in FEATURES)
    rows = [
        (1, generate_text(1, 200).upper()),
        (2, generate_text(1, 200)),
        (3, generate_text(1, 100).upper()),
        (4, "SHORT"),
        (5, None),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, rows),
        DecisionList(
            (
                unsatisfiable_rule,
                (high_capital_share, high_word_count),
                (high_word_count,),
            )
        ),
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept", "rule") == [
        (1, False, "capital_share > 0.1 and words > 100"),
        (2, False, "words > 100"),
        (3, True, None),
        (4, False, None),
        (5, False, None),
    ]
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_executed_plan(result_df.filter("kept"))
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise(spark):
    def uniform_feature(name):
        return (F.pmod(F.xxhash64("id", F.lit(name)), 1000) / 100).alias(name)

    features_df = spark.range(6_000).select(
        "id", F.struct(*map(uniform_feature, "xyz")).alias("features")
    )
    true_label = F.expr("features.x >= 8 or features.y >= 4 and features.z < 2")
    noisy_df = features_df.withColumns(
        {"bad": true_label != (F.col("id") % 25 == 0), "held_out": F.col("id") % 3 == 0}
    )
    decision_list = learn_decision_list(noisy_df)
    rounded_rules = (
        sorted(
            (condition.feature, condition.above, round(condition.threshold))
            for condition in rule
        )
        for rule in decision_list.rules
    )
    assert sorted(rounded_rules) == [
        [("x", True, 8)],
        [("y", True, 4), ("z", False, 2)],
    ]


def test_learned_rules_generalize_to_held_out_documents(spark, trial_dir):
    docs_df, labels_df = (
        read_table(spark, trial_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = (
        apply_quality_rules(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("not base_failed")
    )
    keep_rate_by_label = dict(
        collect_sorted_tuples(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1


@pytest.mark.parametrize(
    "labels",
    [[], [(1, None), (None, 0), (2, 0), (2, 1), (77, 0), (9006, 1), (9006, 1)]],
)
def test_learns_no_rules_without_usable_labels(spark, labels):
    labels_df = create_df(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    rows = (
        [(1, generate_text(1, 90)), (2, generate_text(2, 90)), *make_edge_case_rows()]
        if labels
        else []
    )
    assert (
        learn_quality_rules(create_documents_df(spark, rows), labels_df)
        == DecisionList()
    )
