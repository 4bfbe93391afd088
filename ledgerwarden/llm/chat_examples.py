"""Training examples from conversations: one per assistant reply.

A conversation is written as marked turns. Every assistant turn becomes an
example whose text is the conversation up to and including it; only that
reply is trainable. Turns after the last reply form a closing example with
nothing to train on, so the output holds every turn.

Control strings inside roles and texts gain a backslash after ``<`` and lose it
again in :func:`unescape`; a string that already had backslashes there gains
one more, which keeps the way back exact.

Built-in Spark functions throughout. Defined results: null roles and texts
count as empty; turns are ordered by ``turn``, then role and text, so repeated
turns all stay; rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_length`` and ``is_last``."""
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    # Where each turn ends: the running sum of lengths, kept as one array per conversation.
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<stop:int,length:int,reply:boolean>>").alias("all")),
        lambda s, t: _longer(s, t),
    )["all"]
    wanted = F.filter("spans", lambda s, i: s["reply"] | (i == F.size("spans") - 1))
    texts = listed.withColumn("spans", spans).select("conv_id", F.array_join(marked, "").alias("whole"), wanted.alias("wanted"))
    rows = texts.select("conv_id", "whole", F.size("wanted").alias("n"), F.posexplode("wanted").alias("example", "span"))
    end = F.col("span.stop") + len(END)
    return rows.select(
        "conv_id",
        "example",
        F.substring("whole", F.lit(1), end).alias("text"),
        (F.col("span.stop") - F.col("span.length")).alias("loss_start"),
        F.when(F.col("span.reply"), F.col("span.length")).otherwise(0).alias("loss_length"),
        (F.col("example") == F.col("n") - 1).alias("is_last"),
    )


def _longer(state: Column, turn: Column) -> Column:
    """The spans so far and that of one more turn."""
    length = F.length(turn["text"])
    stop = state["end"] + len(TURN) + F.length(turn["role"]) + len(TEXT) + length
    span = F.struct(stop.alias("stop"), length.alias("length"), (turn["role"] == ASSISTANT).alias("reply"))
    return F.struct((stop + len(END)).alias("end"), F.concat(state["all"], F.array(span)).alias("all"))


def read_turns(text: Column) -> Column:
    """The turns behind a formatted text, as an array of role and text."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda part: part != "")
    bare = F.transform(parts, lambda part: F.split(F.substring(part, len(TURN) + 1, 1 << 30), r"<\|text\|>", 2))
    return F.transform(bare, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: all turns, and all text that is trained on."""
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    per_example = examples.select(
        "conv_id",
        F.struct("example", loss.alias("loss")).alias("trained"),
        F.when(F.col("is_last"), F.col("text")).alias("last"),
        F.length("text").cast("bigint").alias("chars"),
    )
    whole = per_example.groupBy("conv_id").agg(
        read_turns(F.max("last")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list("trained"))["loss"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
