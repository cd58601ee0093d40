"""Chat logs as training text: events fold into messages, messages into one marked string.

Everything is built from SQL functions. A log has one row per event: a streamed delta adds to
its message, an edit replaces the message's text, and a regeneration discards it so that new
deltas can follow. Messages fold side by side, also those of one long conversation.

Turns are written as ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts get
a backslash after their first character, and one more if they had some already, which can be
undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What follows the first character of a control string: of this template or of other common ones.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) from (conv_id, seq, message, kind, role, text).

    ``kind`` is ``delta``, ``edit`` or ``regenerate``; events count in order of ``seq``, and those
    before a message's last edit or regeneration are void. Null texts are empty. The role is that
    of the message's first event that states one, or empty.
    """
    restarts = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    said = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    folded = events.groupBy("conv_id", "message").agg(
        restarts.alias("restart"),
        F.coalesce(F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.sort_array(F.collect_list(F.struct("seq", said.alias("said")))).alias("events"),
    )
    valid = F.filter("events", lambda e: F.col("restart").isNull() | (e.seq >= F.col("restart")))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(valid, lambda e: e.said), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) with the turns in order of ``message``.

    ``loss`` lists the parts of ``formatted`` to learn from, the texts of the assistant: struct
    (start, length) in characters from 0.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    parts = messages.select(
        "conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"),
    ).withColumn("length", F.length("head") + F.length("body") + len(END))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("at", F.coalesce(F.sum("length").over(before), F.lit(0)))
    span = F.struct((F.col("at") + F.length("head")).cast("int").alias("start"), F.length("body").alias("length"))
    return placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"),
    ).select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss")


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learnt): the turns and the text under the loss mask, read back from the format."""
    written = F.filter(F.split("formatted", r"<\|end\|>"), lambda x: x != "")
    turns = F.transform(written, lambda x: F.struct(
        unescape(F.substring_index(F.substring_index(x, TEXT, 1), TURN, -1)).alias("role"),
        unescape(F.substring_index(x, TEXT, -1)).alias("text"),
    ))
    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s.start + 1, s.length)))
    return formatted.select("conv_id", turns.alias("turns"), F.array_join(learnt, "").alias("learnt"), "formatted")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold, format and read back whole logs, and return sizes and digests of what was read."""
    read = parse_conversations(format_conversations(fold_events(events)))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
