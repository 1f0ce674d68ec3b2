"""Render multi-party dialogues as training examples from each participant's perspective.

The participant's own messages get the assistant role and contribute to the loss. All other
participants become named users, and system messages keep the system role::

    <|im_start|>user name=ben
    Is it raining?<|im_end|>
    <|im_start|>assistant
    Not yet.<|im_end|>

A first pass computes each dialogue's length. Dialogues that fit in one example are grouped with a
single shuffle. Longer ones are selected with a Bloom filter and chunked using a sliced running sum.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.bloom import BloomFilter
from tellerlake.llm.bpe import BytePairCodec
from tellerlake.llm.tasks import (
    lengths_to_offsets,
    to_list_array,
    positions_within_segments,
    prepare,
    sanitize_text,
    with_batch_column,
)
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.scan import running_sum, sliced_scan
from tellerlake.session import stored

# ChatML markers that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"
MARKER_PATTERN = r"<\|im_(start|end)\|>"

UNKNOWN_SPEAKER = "unknown"

MESSAGE_ORDER = ["turn", "speaker", "tie"]


def render_speaker_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speaker: str = "system",
    part_chars: int = 32_768,
) -> DataFrame:
    """Return ``text`` and ``loss_spans`` for each ``conv_id``, ``perspective`` and ``part``.

    Each span is a half-open range ``[start, end)`` of zero-based code point offsets covering one
    assistant message and its end marker. ``n_messages`` is the number of messages in the part.
    Dialogues are split at message boundaries into parts of about ``part_chars`` characters, so row
    size does not grow with dialogue length. Concatenating the parts in order restores the dialogue.

    Messages are sorted by turn (nulls first), speaker and the MD5 of the text. Duplicate rows are
    dropped, and null text is treated as empty. Messages without a speaker are attributed to the
    user `UNKNOWN_SPEAKER`. Neither that user nor the system gets a perspective, so a dialogue with
    no other speakers produces no rows. Rows with a null conversation id form one dialogue. ChatML
    markers in texts or names are escaped, and line breaks in names become spaces. Other columns
    are ignored, and empty input produces empty output.
    """
    prepare(turns.sparkSession)
    messages = turns.select(
        *alias_columns(
            conv_id=F.col(conversation_column),
            turn=F.col(turn_column),
            speaker=F.nullif(sanitize_text(speaker_column), F.lit("")),
            text=sanitize_text(text_column),
        )
    )
    message_length = F.length(F.concat_ws("", F.lit(START + END), "speaker", "text"))
    dialogue_hash = F.xxhash64("conv_id")
    lengths = messages.groupBy(dialogue_hash.alias("dialogue")).agg(
        F.sum(message_length).alias("chars")
    )
    long_dialogues = stored(lengths.filter(F.col("chars") > part_chars))
    long_df, short_df = BloomFilter.of_all(long_dialogues, F.col("dialogue")).split(
        messages, dialogue_hash
    )
    parts = _group_short_dialogues(short_df)
    if not long_dialogues.isEmpty():
        parts = parts.unionByName(
            _chunk_long_dialogues(long_df, message_length, part_chars)
        )

    rendered = F.transform(
        "messages", lambda message: _render_message(message, system_speaker)
    )
    return (
        parts.filter(F.col("perspective") != system_speaker)
        .withColumn("messages", rendered)
        .select(
            "conv_id",
            "perspective",
            "part",
            *alias_columns(
                n_messages="size(messages)",
                text=r"array_join(transform(messages, m -> concat(m.head, m.body, '\n')), '')",
                loss_spans=_compute_loss_spans(F.col("messages")),
            ),
        )
    )


def with_token_masks(dialogues: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` of the same length to rendered dialogues.

    The two ChatML markers are appended to the byte-level tokenizer's vocabulary. Tokens never cross
    a span boundary, so the tokens selected by the mask decode to exactly the assistant's messages.
    """
    sc = dialogues.sparkSession.sparkContext
    codec = sc.broadcast(BytePairCodec(tokenizer_path, [START, END]))

    def tokenize(rows: pa.StructArray) -> pa.StructArray:
        segments, segment_counts = [], []
        for row in rows.to_pylist():
            boundaries = [
                0,
                *(offset for span in row["loss_spans"] for offset in span.values()),
                None,
            ]
            segments += [row["text"][start:end] for start, end in pairwise(boundaries)]
            segment_counts.append(len(boundaries) - 1)
        ids = codec.value.encode(pa.array(segments, pa.string()))
        lengths = ids.value_lengths().to_numpy()
        loss_mask = np.repeat(
            positions_within_segments(segment_counts) % 2 == 1, lengths
        )
        offsets = lengths_to_offsets(lengths)[lengths_to_offsets(segment_counts)]
        columns = [
            to_list_array(offsets, ids.flatten()),
            to_list_array(offsets, loss_mask),
        ]
        return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    return_type = "struct<input_ids: array<int>, loss_mask: array<boolean>>"
    encoded = with_batch_column(
        dialogues, "input_ids", tokenize, F.struct("text", "loss_spans"), return_type
    )
    token_struct = F.col("input_ids")
    return encoded.withColumns(
        {"input_ids": token_struct.input_ids, "loss_mask": token_struct.loss_mask}
    )


def _group_short_dialogues(messages: DataFrame) -> DataFrame:
    """Return a single ``part`` with all ``messages`` sorted, per short dialogue and speaker."""
    with_tiebreaker = "struct(m.turn AS turn, m.speaker AS speaker, md5(m.text) AS tie, m.text AS text)"
    return (
        messages.groupBy("conv_id")
        .agg(*alias_columns(found="collect_set(struct(turn, speaker, text))"))
        .selectExpr(
            "conv_id",
            f"sort_array(transform(found, m -> {with_tiebreaker})) AS messages",
        )
        .selectExpr(
            "*",
            "0L AS part",
            "explode(array_distinct(messages.speaker)) AS perspective",
        )
    )


def _chunk_long_dialogues(
    messages: DataFrame, message_length: Column, part_chars: int
) -> DataFrame:
    """Split dialogues of any length into parts without collecting a whole dialogue in one task.

    The output has the same columns as `_group_short_dialogues`.
    """
    speakers = messages.selectExpr("conv_id", "speaker AS perspective").distinct()
    parts = (
        messages.distinct()
        .withColumn("tie", F.md5("text"))
        .transform(
            sliced_scan, ["conv_id"], MESSAGE_ORDER, chars=running_sum(message_length)
        )
        .groupBy(
            "conv_id",
            F.floor((F.col("chars") - message_length) / part_chars).alias("part"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(*MESSAGE_ORDER, "text"))).alias(
                "messages"
            )
        )
    )
    return lookup(parts, speakers, ["conv_id"], "inner")


def _escape_chat_markers(text: Column) -> Column:
    return F.regexp_replace(text, MARKER_PATTERN, "<|im $1|>")


def _render_message(message: Column, system_speaker: str) -> Column:
    is_assistant = message.speaker.eqNullSafe(F.col("perspective"))
    name = F.regexp_replace(
        _escape_chat_markers(F.ifnull(message.speaker, F.lit(UNKNOWN_SPEAKER))),
        r"\R",
        " ",
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(message.speaker == system_speaker, "system")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    header = F.concat(F.lit(START), role, F.lit("\n"))
    return F.struct(
        *alias_columns(
            head=header,
            body=F.concat(_escape_chat_markers(message.text), F.lit(END)),
            own=is_assistant,
        )
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.chars + F.length(message.head)
        end = start + F.length(message.body)
        appended = F.array_append(
            acc.spans, F.struct(*alias_columns(start=start, end=end))
        )
        spans = F.when(message.own, appended).otherwise(acc.spans)
        return F.struct(*alias_columns(chars=end + 1, spans=spans))

    empty_spans = F.array().cast("array<struct<start int, end int>>")
    initial = F.struct(*alias_columns(chars="0", spans=empty_spans))
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc.spans)
