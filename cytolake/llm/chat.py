"""Build chat training examples from conversations, rendering each participant in turn as the assistant."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm.frames import let, with_struct_fields
from cytolake.operators.joins import join_lookup
from cytolake.operators.numbering import with_global_row_numbers
from cytolake.sources.scratch import stage

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
_TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, a header line, the text, ``end`` and a newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    named_user: str = "user name="

    def header(self, speaker: Column, perspective: Column) -> Column:
        name = F.regexp_replace(
            self.defused(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER))), r"\s+", "_"
        )
        role = (
            F.when(speaker == SYSTEM_ROLE, self.system)
            .when(speaker == perspective, self.assistant)
            .otherwise(F.concat(F.lit(self.named_user), name))
        )
        return F.concat(F.lit(self.start), role, F.lit("\n"))

    def defused(self, text: Column) -> Column:
        """Escape start and end markers in the text by inserting a space into each, to prevent message injection."""
        for marker in (self.start, self.end):
            text = F.replace(
                text, F.lit(marker), F.lit(re.sub("^.", r"\g<0> ", marker))
            )
        return text


CHATML = ChatTemplate()


def build_perspective_examples(
    turns: DataFrame, template: ChatTemplate = CHATML, *, part_turns: int = 512
) -> DataFrame:
    """Build one example per conversation and participant from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``role`` identifies the speaker, and every role except ``system`` is a participant. Output columns:

    - ``conv_id``, ``part``, ``n_turns`` and ``perspective``, the participant rendered as the assistant;
    - ``text``, the full dialogue, with all other participants rendered as named users;
    - ``loss_mask``, the end-exclusive character ranges to train on: each of the participant's messages,
      including its end marker; and ``n_loss_chars``, their total length.

    Conversations longer than ``part_turns`` turns are split into parts, which bounds the example size
    without dropping turns. Each later part is prefixed with the conversation's leading system messages and
    the turn just before the part. These are context only: they are excluded from the loss mask and from
    ``n_turns``, and do not produce a perspective.

    Turns are ordered by turn number, nulls first, then by role and text; duplicate rows are kept. A null
    text is treated as empty. A null role is rendered as a user named ``unknown`` and never gets a perspective.
    A part with no participants is rendered once, with a null perspective and an empty mask. Rows with a null
    ``conv_id`` form a single conversation. Other columns are ignored.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        "role",
        template.defused(F.coalesce("text", F.lit(""))).alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "own"))).alias(
        "turns"
    )
    parts_df = (
        _split_into_parts(turns, part_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )
    own_turns = F.filter("turns", lambda turn: turn["own"])
    speakers = F.array_distinct(
        F.array_compact(F.array_remove(own_turns["role"], SYSTEM_ROLE))
    )
    counted_df = parts_df.withColumn("n_turns", F.size(own_turns).cast("bigint"))
    exploded_df = counted_df.withColumn("perspective", F.explode_outer(speakers))

    def to_message(turn: Column) -> Column:
        return F.struct(
            template.header(turn["role"], F.col("perspective")).alias("header"),
            F.concat(turn["text"], F.lit(template.end)).alias("body"),
            (turn["own"] & (turn["role"] == F.col("perspective"))).alias("trained"),
        )

    return with_struct_fields(
        exploded_df, let(F.transform("turns", to_message), _render_example)
    ).drop("turns")


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part``, and copy context turns into later parts with ``own`` set to false.

    Row numbering requires a global sort, so it is applied only to the turns of long conversations.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = stage(
        turn_counts.filter(F.col("count") > part_turns).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return turns.selectExpr("*", "0L as part", "true as own")

    def join_on_conv_id(
        df: DataFrame, lookup_df: DataFrame, how: str, salt_col: str
    ) -> DataFrame:
        return join_lookup(
            df, lookup_df, ["conv_id"], how, spread_by=salt_col, nulls_match=True
        )

    salted_df = turns.withColumn("lot", F.xxhash64(*_TURN_ORDER))
    numbered_df = with_global_row_numbers(
        join_on_conv_id(salted_df, long_conv_ids, "semi", "lot"),
        ["conv_id", *_TURN_ORDER],
    )
    bounds_df = numbered_df.groupBy("conv_id").agg(
        F.min("row_no").alias("first_no"),
        F.max("row_no").alias("last_no"),
        F.min(F.when(~F.col("role").eqNullSafe(SYSTEM_ROLE), F.col("row_no"))).alias(
            "first_spoken_no"
        ),
    )
    context_end_expr = (
        "if(row_no < first_spoken_no, last_no, least(row_no + 1, last_no))"
    )
    parts_expr = f"sequence((row_no - first_no) div {part_turns}, ({context_end_expr} - first_no) div {part_turns})"
    split_df = join_on_conv_id(numbered_df, bounds_df, "inner", "row_no").selectExpr(
        "*", f"posexplode({parts_expr}) as (copy, part)"
    )
    unsplit_df = join_on_conv_id(salted_df, long_conv_ids, "anti", "lot").selectExpr(
        *turns.columns, "0L as part", "true as own"
    )
    return unsplit_df.union(split_df.selectExpr(*turns.columns, "part", "copy = 0"))


def _render_example(messages: Column) -> Column:
    def add_message(state: Column, message: Column) -> Column:
        start = state["length"] + F.length(message["header"])
        end = start + F.length(message["body"])
        extended_mask = F.array_append(
            state["mask"], F.struct(start.alias("start"), end.alias("end"))
        )
        mask = F.when(message["trained"], extended_mask).otherwise(state["mask"])
        return F.struct((end + 1).alias("length"), mask.alias("mask"))

    def finish(state: Column) -> Column:
        lines = F.transform(
            messages,
            lambda message: F.concat(message["header"], message["body"], F.lit("\n")),
        )
        n_loss_chars = F.aggregate(
            state["mask"],
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        )
        return F.struct(
            F.array_join(lines, "").alias("text"),
            state["mask"].alias("loss_mask"),
            n_loss_chars.alias("n_loss_chars"),
        )

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<length:bigint,mask:array<struct<start:bigint,end:bigint>>>"
    )
    return F.aggregate(messages, initial_state, add_message, finish)
