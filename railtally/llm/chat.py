"""Chat formatting: convert multi-speaker conversations into one training example per speaker."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.basics import integer_divide
from railtally.llm.expressions import total_span_length, let, null_to_empty, span
from railtally.llm.scratch import settle
from railtally.operators.ordered import slice_ordered_groups

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a message as ``{opening}{role}{naming}{name}\\n{content}{closing}\\n``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    naming: str = " name="

    def header(self, message: Column) -> Column:
        name = null_to_empty(F.concat(F.lit(self.naming), message["name"]))
        return F.concat(F.lit(self.opening), message["role"], name, F.lit("\n"))

    def render(self, message: Column) -> Column:
        return F.concat(
            self.header(message), message["content"], F.lit(f"{self.closing}\n")
        )

    def defused(self, text: Column) -> Column:
        """Escape special tokens in ``text`` by inserting a space, to prevent message injection."""
        for token in (self.opening, self.closing):
            text = F.replace(text, F.lit(token), F.lit(f"{token[:1]} {token[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_messages: int = 512,
) -> DataFrame:
    """Build one training example per conversation and participating speaker.

    In each example, that speaker is the assistant and the others are users who keep their names.
    ``messages`` holds ``role``, ``name``, ``content`` and the loss mask ``trained``; ``text`` is
    the rendered conversation. ``loss_spans`` covers the ``n_trained_chars`` characters of ``text``
    that contribute to the loss: the assistant's content and its closing token. System messages
    keep their role and are masked.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``;
    other columns are ignored. Messages are ordered by turn, nulls last, with ties broken by speaker
    and text hash. Duplicate rows are dropped and null text is treated as empty. A null speaker
    becomes a user named "unknown" and gets no example, so a conversation with no named participant
    produces no output. Rows with a null ``conv_id`` form one conversation.

    Conversations longer than ``max_messages`` are split into consecutive parts, numbered from 0 in
    ``part``, with one example per speaker in each part. No message is dropped or truncated.
    """
    speaker = F.col(speaker_col).cast("string")
    content = null_to_empty("text")
    sort_key = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        F.col("turn"),
        speaker.alias("speaker"),
        F.xxhash64(content).alias("content_hash"),
    )
    messages_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        sort_key.alias("place"),
        content.alias("content"),
    )
    parts_df = (
        messages_df.join(
            _assign_overflow_parts(messages_df, max_messages),
            ["conversation", "place"],
            "left",
        )
        .groupBy("conversation", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(F.sort_array(F.collect_set(F.struct("place", "content"))).alias("said"))
    )
    participants = F.array_remove(
        F.array_compact(F.array_distinct("said.place.speaker")), SYSTEM
    )
    examples_df = parts_df.withColumn("speaker", F.explode(participants)).withColumn(
        "messages",
        F.transform(
            "said", lambda turn: _to_chat_message(F.col("speaker"), turn, template)
        ),
    )
    return examples_df.select(
        "conversation.conv_id",
        "part",
        "speaker",
        "messages",
        F.array_join(F.transform("messages", template.render), "").alias("text"),
        _loss_spans(F.col("messages"), template).alias("loss_spans"),
    ).withColumn("n_trained_chars", total_span_length("loss_spans"))


def _assign_overflow_parts(df: DataFrame, max_messages: int) -> DataFrame:
    """Assign a ``part`` to each message beyond the first part, without shuffling message text."""
    oversized_df = (
        df.groupBy("conversation").count().filter(F.col("count") > max_messages)
    )
    keys_df = df.select("conversation", "place").join(
        settle(oversized_df), "conversation", "left_semi"
    )
    ordered = slice_ordered_groups(keys_df.distinct(), ["conversation"], "place")
    numbered_df = ordered.with_running_sum("number", F.lit(1)).rows
    part = integer_divide(F.col("number") - 1, max_messages).alias("part")
    return settle(
        numbered_df.select("conversation", "place", part).filter(F.col("part") > 0)
    )


def _to_chat_message(assistant: Column, turn: Column, template: ChatTemplate) -> Column:
    speaker = turn["place"]["speaker"]
    role = (
        F.when(speaker == assistant, ASSISTANT)
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(USER)
    )
    name = F.regexp_replace(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), r"\s", " ")
    return F.struct(
        role.alias("role"),
        F.when(role == USER, template.defused(name)).alias("name"),
        template.defused(turn["content"]).alias("content"),
        (role == ASSISTANT).alias("trained"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def append_offset(offsets: Column, message: Column) -> Column:
        return F.concat(
            offsets, F.array(F.array_max(offsets) + F.length(template.render(message)))
        )

    def build_spans(offsets: Column) -> Column:
        def get_loss_span(message: Column, i: Column) -> Column:
            content_start = offsets[i] + F.length(template.header(message))
            return F.when(message["trained"], span(content_start, offsets[i + 1] - 1))

        return F.array_compact(F.transform(messages, get_loss_span))

    return let(
        F.aggregate(messages, F.array(F.lit(0)).cast("array<int>"), append_offset),
        build_spans,
    )
