"""Chat transcripts rendered as training text with a loss mask.

The turns of a conversation are gathered as structs and sorted; neighbouring turns of one
role become one block; the blocks are concatenated. All of it is Spark expressions.

A block reads ``<|im_start|>role\\n text <|im_end|>\\n`` without the blanks; the turns inside
it are parted by ``<|im_next|>``. So that no text can imitate these marks, every ``<|`` in
a text becomes ``<\\|``, and an existing ``<\\|`` gets one more backslash; ``read_turns``
takes them away again. The text is kept in segments, each with a flag that says whether
the model is trained on it: only the texts of the assistant are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import hex_sha256

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
LINE_BREAK = "<|im_line|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments``.

    ``formatted`` is the concatenation of ``segments.text``; ``segments.loss`` is the loss
    mask. Turns are ordered by ``turn`` (null first), ties by role and text. A null role or
    text counts as empty; repeated rows are repeated turns; a null ``conv_id`` is a
    conversation of its own; no rows give no rows. Other columns are ignored.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    everything = F.col("turns")
    last = F.size(everything) - 1

    def segments(turn: Column, at: Column) -> Column:
        continues = (at > 0) & (F.get(everything, at - 1)["role"] == turn["role"])
        ends = (at == last) | (F.get(everything, at + 1)["role"] != turn["role"])
        name = F.regexp_replace(escaped(turn["role"]), "\n", LINE_BREAK)
        opening = F.when(continues, F.lit(NEXT)).otherwise(F.concat(F.lit(START), name, F.lit("\n")))
        closing = F.when(ends, F.lit(END + "\n")).otherwise(F.lit(""))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == TRAINED_ROLE).alias("loss")),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    rendered = gathered.select("conv_id", F.flatten(F.transform(everything, segments)).alias("segments"))
    return rendered.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns, as an array of (role, text), parsed from a formatted conversation."""

    def turns_of(block: Column) -> Column:
        name = F.substring_index(block, "\n", 1)
        role = unescaped(F.regexp_replace(name, r"<\|im_line\|>", "\n"))
        body = F.substr(F.substring_index(block, END, 1), F.length(name) + 2)
        return F.transform(
            F.split(body, r"<\|im_next\|>", -1), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
        )

    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns_of))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them, as counts and digests."""
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("segments")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        hex_sha256(spoken).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        hex_sha256(F.col("trained")).alias("loss_sha256"),
        "formatted_chars",
    )
