"""Chat formatting by prefix-target expansion: one training example for every reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
# Where a control string of this or another common template begins: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Break every control string with a backslash after its first character; ``unescape`` restores the text."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text", trainable: str = "assistant") -> DataFrame:
    """Explode every ``trainable`` turn into an example that ends with it.

    An example's text is the formatted conversation up to and including that
    turn; only the reply itself is trained on: the characters from
    ``loss_start`` (from 0) up to, not including, ``loss_end``. A conversation
    that doesn't end with a trainable turn gets one more example that holds all
    of it and trains nothing (both null), so no turn is lost.

    Returns the conversation's id, ``example`` (from 1), ``text``,
    ``loss_start``, ``loss_end``. Turns go in order of ``turn``, those without
    one last, ties by role and text; repeated rows are repeated turns. A null
    role or text is empty. Rows without a conversation id form one.
    """
    name, said = F.coalesce(F.col(role), F.lit("")), escape(F.coalesce(F.col(text), F.lit("")))
    head = F.concat(F.lit(START), escape(name), F.lit(MIDDLE))
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), name.alias("role"),
                        head.alias("head"), said.alias("said"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_last(), "role", "said")
    piece = F.concat("head", "said", F.lit(END))
    laid = rows.select("conv", "role", piece.alias("piece"), F.length("head").alias("head"), F.length("said").alias("said"),
                       F.sum(F.length(piece).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    whole = laid.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("end", "piece", "role", "head", "said"))).alias("turns"))
    whole = whole.select("conv", F.concat_ws("", F.col("turns.piece")).alias("transcript"), F.filter(
        F.transform("turns", lambda t: F.struct(t["end"], t["role"], t["said"])),
        lambda t: (t["role"] == trainable) | (t["end"] == F.element_at("turns", -1)["end"])).alias("targets"))
    each = whole.select("conv", "transcript", F.posexplode("targets").alias("at", "target"))
    reply, stop = F.col("target.role") == trainable, F.col("target.end") - len(END)
    return each.select(F.col("conv").alias(conversation), (F.col("at") + 1).alias("example"),
                       F.col("transcript").substr(F.lit(1), F.col("target.end").cast("int")).alias("text"),
                       F.when(reply, stop - F.col("target.said")).alias("loss_start"), F.when(reply, stop).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), with control strings restored."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, MIDDLE, 1).substr(F.lit(len(START) + 1), F.length(p))).alias("role"),
        unescape(F.substring_index(p, MIDDLE, -1)).alias("text")))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read examples back: per conversation, its turns and all trained text, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` all text under the loss mask, in order, with nothing between.
    """
    trained = unescape(F.coalesce(F.col("text").substr((F.col("loss_start") + 1).cast("int"),
                                                       (F.col("loss_end") - F.col("loss_start")).cast("int")), F.lit("")))
    back = examples.groupBy(conversation).agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"))
    back = back.select(conversation, "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                       F.concat_ws("", F.col("trained.text")).alias("loss"))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select(conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
