"""Rebuilding conversations from event logs and rendering them as training text.

A log holds one row per event: ``open`` starts a message with its role, ``delta`` appends a piece
of streamed text, ``edit`` replaces the text written so far, ``regenerate`` clears it for deltas
that follow.  Events of a message are folded in order of ``seq``; messages are joined in order
of ``turn``.  Messages are folded one by one, so a long conversation is spread over many tasks
until its final text is joined.

A rendered message is ``### role: text</turn>`` and a line feed.  A backslash is put into every
control string (and doubled) inside texts, so no text can open or close a message, and removing
the backslashes gives the text back.

Defined cases: null text is empty; a null role reads back as empty; a message without ``open``
has no role; an event delivered again counts once; an empty log gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER = "### "
END = "</turn>"
# The role under the loss: the model learns to write these texts.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings with backslashes."""
    return F.regexp_replace(text, r"\\|#(?=##)|<(?=/turn>)", r"$0\\")


def escape_role(role: Column) -> Column:
    """As ``escape``, for a role, which also ends at a colon."""
    return F.regexp_replace(role, r"[\\:#<]", r"\\$0")


def unescape(text: Column) -> Column:
    """Take back ``escape``: a backslash stands before one character of text, or splits a
    control string."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the final messages of a log (conv_id, seq, turn, event, role, text)."""
    replaces = F.col("event").isin("edit", "regenerate")
    last = F.max(F.when(replaces, F.col("seq"))).over(Window.partitionBy("conv_id", "turn"))
    piece = F.when((F.col("event") != "open") & (F.col("_last").isNull() | (F.col("seq") >= F.col("_last"))),
                   F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    pieces = F.array_sort(F.collect_set(piece))
    return (events.withColumn("_last", last).groupBy("conv_id", "turn")
            .agg(F.max(F.when(F.col("event") == "open", F.col("role"))).alias("role"),
                 F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one text per conversation and the spans to learn.

    Spans are (start, length) in code points of ``formatted``, one per learned message, and hold
    exactly its escaped text.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(HEADER), escape_role(role), F.lit(": "))
    body = escape(F.coalesce("text", F.lit("")))
    rendered = messages.select("conv_id", F.struct(
        "turn", head.alias("head"), body.alias("body"), (role == LEARNED_ROLE).alias("learned")).alias("m"))
    size = len(END) + 1

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["head"])
        length = F.length(m["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + size).alias("at"), F.when(
            m["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("_messages"))
            .select("conv_id", F.array_join(F.transform("_messages", lambda m: F.concat(
                m["head"], m["body"], F.lit(END + "\n"))), "").alias("formatted"),
                F.aggregate("_messages", nothing, place, lambda done: done["spans"]).alias("loss_spans")))


def parse(formatted: Column) -> Column:
    """Read a rendered conversation back: an array of (role, text)."""
    messages = F.split(formatted, END + "\n", -1)
    header = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), lambda m: F.struct(
        unescape(F.regexp_extract(m, header, 1)).alias("role"),
        unescape(F.regexp_extract(m, header, 2)).alias("text")))


def format_digest(events: DataFrame) -> DataFrame:
    """Format every conversation of a log, and describe what reads back from the formatted text."""
    formatted = render(fold_events(events))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                            F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
