"""Build training examples from multi-party conversations, one per participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokehouse.llm.columns import SPANS_TYPE, column
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.operators.rows import hash_repartition
from spokehouse.sources.scratch import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Role prefixes and turn delimiters. `%s` is the speaker's name. Defaults to ChatML."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
    system_speaker: str = "system",
    conv_id: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each conversation with each participant as the assistant and the rest as named users.

    Returns `conv_id`, `participant`, `part`, `n_turns`, `text`, `loss_spans` and `n_loss_chars`.
    The spans define the loss mask in code points, covering the text and end marker of each of the
    participant's turns. They are computed from lengths, so markers in a message cannot shift them.

    A conversation longer than `max_turns` is split into numbered parts that concatenate to the
    full text, and is never collected in a single task. Turns are deduplicated and ordered by turn
    number, speaker and text, nulls first. `system_speaker` keeps the system role and a null speaker
    is rendered as `unknown`; neither gets its own example. Null text is treated as empty, and
    turns with a null conversation id are grouped into one conversation.
    """
    turns = turns.select(
        column(conv_id).alias("conv_id"),
        column(turn).alias("turn"),
        column(speaker).cast("string").alias("speaker"),
        coalesce(column(text), lit("")).alias("text"),
    )
    sorted_turns = sort_array(collect_set(struct("turn", "speaker", "text"))).alias(
        "turns"
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.where(col("count") > max_turns).drop("count")
    )

    short_convs = skew_safe_join(
        turns, long_conv_ids, ["conv_id"], "anti", nulls_match=True
    )
    perspectives = short_convs.groupBy("conv_id").agg(
        lit(0).cast("long").alias("part"), sorted_turns
    )
    perspectives = perspectives.withColumn(
        "participant", explode(array_distinct("turns.speaker"))
    )
    if not long_conv_ids.isEmpty():
        long_convs = skew_safe_join(
            turns, long_conv_ids, ["conv_id"], "semi", nulls_match=True
        ).distinct()
        ordered = OrderedGroups.of(long_convs, ["conv_id"], ["turn", "speaker", "text"])
        part = expr(f"(rank - 1) div {max_turns:d}").alias("part")
        parts = (
            ordered.with_rank("rank").rows().groupBy("conv_id", part).agg(sorted_turns)
        )
        speakers = (
            ordered.rows().selectExpr("conv_id", "speaker AS participant").distinct()
        )
        parts = hash_repartition(parts, "conv_id", "part")
        perspectives = perspectives.unionByName(
            skew_safe_join(parts, speakers, ["conv_id"], nulls_match=True)
        )
    return _render(
        perspectives.where(col("participant") != system_speaker),
        template,
        system_speaker,
    )


def _render(
    perspectives: DataFrame, template: ChatTemplate, system_speaker: str
) -> DataFrame:
    def format_message(turn: Column) -> Column:
        is_assistant = turn["speaker"].eqNullSafe(col("participant"))
        name = regexp_replace(
            coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER)), r"\s+", " "
        )
        prefix = (
            when(is_assistant, template.assistant)
            .when(turn["speaker"] == system_speaker, template.system)
            .otherwise(format_string(template.user, name))
        )
        body = concat(turn["text"], lit(template.end))
        return struct(
            is_assistant.alias("own"), prefix.alias("head"), body.alias("body")
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["position"] + length(message["head"])
        end = start + length(message["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message["own"], array_append(acc["spans"], span))
        position = end + len(template.separator)
        return struct(
            position.alias("position"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial_state = struct(
        lit(0).alias("position"), array().cast(SPANS_TYPE).alias("spans")
    )
    lines = transform(
        "messages", lambda m: concat(m.head, m.body, lit(template.separator))
    )
    rendered = perspectives.withColumn(
        "messages", transform("turns", format_message)
    ).select(
        "conv_id",
        "participant",
        "part",
        size("messages").alias("n_turns"),
        array_join(lines, "").alias("text"),
        aggregate("messages", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )
    n_loss_chars = aggregate(
        "loss_spans", lit(0), lambda total, span: total + span.end - span.start
    )
    return rendered.withColumn("n_loss_chars", n_loss_chars)
