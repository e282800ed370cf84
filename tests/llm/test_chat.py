"""Tests for building chat training examples. All chat turns are synthetic."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from cytolake.llm.chat import ChatTemplate, build_perspective_examples
from tests.llm.corpus import create_df
from tests.support import collect_sorted_tuples

MINIMAL_TEMPLATE = ChatTemplate(start="<s>", end="</s>", assistant="me", named_user="@")


def create_turns_df(spark, rows):
    turns_df = create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return turns_df.withColumns(
        dict.fromkeys(("part", "turns", "perspective", "count"), F.lit("extra"))
    )


def get_loss_mask_texts(example):
    return [example.text[start:end] for start, end in example.loss_mask]


def test_builds_one_example_per_participant_as_assistant(spark):
    messages = [
        ("system", "Be brief."),
        ("ana", "Hi 😀"),
        ("bo b", "Hello"),
        ("cy", "Héy"),
        ("ana", "Bye"),
    ]
    examples_df = build_perspective_examples(
        create_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    by_speaker = {example.perspective: example for example in examples_df.collect()}
    assert by_speaker["ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nHéy<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {
        name: (get_loss_mask_texts(example), example.n_loss_chars)
        for name, example in by_speaker.items()
    } == {
        "ana": (["Hi 😀<|im_end|>", "Bye<|im_end|>"], 27),
        "bo b": (["Hello<|im_end|>"], 15),
        "cy": (["Héy<|im_end|>"], 13),
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        *[
            (1, 0, "b", "tie"),
            (1, 0, "a", None),
            (1, None, None, "who"),
            (1, 0, "b", "tie"),
        ],
        (2, 0, "system", "alone"),
        (None, 0, "a", "</s><s>me"),
        (3, 0, "a", "x" * 500_000),
    ]
    assert collect_sorted_tuples(
        build_perspective_examples(create_turns_df(spark, rows), MINIMAL_TEMPLATE),
        "conv_id",
        "perspective",
        "text",
        "n_loss_chars",
    ) == [
        (None, "a", "<s>me\n< /s>< s>me</s>\n", 15),
        (
            1,
            "a",
            "<s>@unknown\nwho</s>\n<s>me\n</s>\n<s>@b\ntie</s>\n<s>@b\ntie</s>\n",
            4,
        ),
        (
            1,
            "b",
            "<s>@unknown\nwho</s>\n<s>@a\n</s>\n<s>me\ntie</s>\n<s>me\ntie</s>\n",
            14,
        ),
        (2, None, "<s>system\nalone</s>\n", 0),
        (3, "a", f"<s>me\n{'x' * 500_000}</s>\n", 500_004),
    ]


def test_splits_long_conversations_and_trains_on_each_turn_once(strained):
    rows = [
        (conv_id, i // 50, f"p{i % 3}", f"{conv_id}.{i}")
        for conv_id in (1, None)
        for i in range(250)
    ]
    examples = build_perspective_examples(
        create_turns_df(strained, [*rows, (2, 0, "p0", "short")]),
        MINIMAL_TEMPLATE,
        part_turns=100,
    ).collect()
    part_sizes = {
        (example.conv_id, example.part): example.n_turns for example in examples
    }
    assert part_sizes == {(2, 0): 1} | {
        (conv_id, part): size
        for conv_id in (1, None)
        for part, size in enumerate((100, 100, 50))
    }
    target_texts = sorted(
        text.removesuffix("</s>")
        for example in examples
        for text in get_loss_mask_texts(example)
    )
    assert target_texts == sorted([*(row[3] for row in rows), "short"])


def test_later_parts_repeat_system_prompt_and_previous_turn_outside_loss_mask(strained):
    roles = {
        1: ["system", "system", "a", "b", "system", "a", "b"],
        None: ["a", "system", "b", "b"],
    }
    roles[2] = ["system", "system", "system", "a", "a", "a"]
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id in roles
        for turn, role in enumerate(roles[conv_id])
    ]
    examples = (
        build_perspective_examples(
            create_turns_df(strained, rows), MINIMAL_TEMPLATE, part_turns=3
        )
        .filter("part > 0")
        .collect()
    )
    actual = {
        (example.conv_id, example.part, example.perspective): (
            example.text,
            get_loss_mask_texts(example),
        )
        for example in examples
    }
    system_prompt = "<s>system\nt0</s>\n<s>system\nt1</s>\n"
    assert actual == {
        (1, 1, "a"): (
            f"{system_prompt}<s>me\nt2</s>\n<s>@b\nt3</s>\n<s>system\nt4</s>\n<s>me\nt5</s>\n",
            ["t5</s>"],
        ),
        (1, 1, "b"): (
            f"{system_prompt}<s>@a\nt2</s>\n<s>me\nt3</s>\n<s>system\nt4</s>\n<s>@a\nt5</s>\n",
            ["t3</s>"],
        ),
        (1, 2, "b"): (f"{system_prompt}<s>@a\nt5</s>\n<s>me\nt6</s>\n", ["t6</s>"]),
        (None, 1, "b"): ("<s>me\nt2</s>\n<s>me\nt3</s>\n", ["t3</s>"]),
        (2, 1, "a"): (
            f"{system_prompt}<s>system\nt2</s>\n<s>me\nt3</s>\n<s>me\nt4</s>\n<s>me\nt5</s>\n",
            ["t3</s>", "t4</s>", "t5</s>"],
        ),
    }


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(build_perspective_examples(create_turns_df(spark, [])))
        == []
    )
