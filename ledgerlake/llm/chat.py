"""Chat conversations with text and attachments as one training string each.

A visitor turns each content part into text: a text part into its escaped words,
an image, audio clip or document into a placeholder.  The attachments behind the
placeholders are recorded in order, with the tokens each will expand to.  All of
it is DataFrame expressions.

A turn reads ``<|turn|>role<|text|>content<|end|>``.  Inside roles and texts a
backslash is doubled and the bar of ``<|`` gets one, so no text can look like a
marker and reading back is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: A content part.  ``text`` is for text parts; the others name their content in ``ref`` and give its size.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
PARTS = f"array<{PART}>"

PATCH = 14
#: Tokens that each kind of attachment expands to.  A missing size counts as the smallest.
TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: F.ceil(F.coalesce(p["width"], F.lit(1)) / PATCH) * F.ceil(F.coalesce(p["height"], F.lit(1)) / PATCH),
    "audio": lambda p: F.ceil(F.coalesce(p["seconds"], F.lit(0.0)) * 25),
    "document": lambda p: F.coalesce(p["pages"], F.lit(1)) * 512,
}


def escape(text: Column) -> Column:
    """``text`` with no marker in it; a leading bar is escaped too, as the part before may end in ``<``."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"(^|(?<=<))\|", r"\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def visit(part: Column) -> Column:
    """A part as ``(shown, type, ref, tokens)``; the last three are null for text.

    A part of unknown type is an attachment without tokens; a null part or type
    is an empty text.
    """
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    tokens = F.lit(0).cast("bigint")
    for kind, count in TOKENS.items():
        tokens = F.when(part["type"] == kind, count(part).cast("bigint")).otherwise(tokens)
    known = F.when(part["type"].isin(*TOKENS), part["type"]).otherwise("attachment")
    return F.struct(
        F.when(is_text, F.coalesce(escape(part["text"]), F.lit(""))).otherwise(F.concat(F.lit("<|"), known, F.lit("|>"))).alias("shown"),
        F.when(~is_text, part["type"]).alias("type"),
        F.when(~is_text, part["ref"]).alias("ref"),
        F.when(~is_text, tokens).alias("tokens"),
    )


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    learn_from: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    Turns are ordered by number, null first, then by role and content; repeated
    rows are turns of their own.  A null role is empty, null parts have no
    content.  ``loss_spans`` are the places of the text parts of ``learn_from``
    turns, as offset from 0 and length in characters.  Rows without a
    conversation id form one conversation.  Other columns are not read.
    """
    shown = turns.select(
        col(conv_col).alias("conv"),
        col(turn_col).alias("turn"),
        F.coalesce(col(role_col), F.lit("")).alias("role"),
        F.transform(F.coalesce(col(parts_col), F.array().cast(PARTS)), visit).alias("parts"),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    shown = shown.withColumn("head", head).withColumn(
        "line", F.concat("head", F.array_join("parts.shown", ""), F.lit(END))
    )
    order = Window.partitionBy("conv").orderBy("turn", "role", "line").rowsBetween(Window.unboundedPreceding, -1)
    placed = shown.withColumn("at", F.coalesce(F.sum(F.length("line")).over(order), F.lit(0)))
    lengths = F.transform("parts.shown", lambda s: F.length(s))

    def span(part: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda a, b: a + b)
        start = F.col("at") + F.length("head") + before
        return F.when(part["type"].isNull(), F.struct(start.alias("start"), F.length(part["shown"]).cast("bigint").alias("length")))

    learnt = F.when(F.col("role") == learn_from, F.filter(F.transform("parts", span), lambda s: s.isNotNull()))
    files = F.filter("parts", lambda p: p["tokens"].isNotNull())
    row = F.struct(
        "at",
        "line",
        F.coalesce(learnt, F.array().cast("array<struct<start:bigint,length:bigint>>")).alias("spans"),
        F.transform(files, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))).alias("files"),
    )
    whole = placed.groupBy("conv").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return whole.select(
        F.col("conv").alias(conv_col),
        F.array_join("rows.line", "").alias("formatted"),
        F.flatten("rows.spans").alias("loss_spans"),
        F.flatten("rows.files").alias("attachments"),
        F.aggregate(F.flatten("rows.files"), F.lit(0).cast("bigint"), lambda a, f: a + f["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``(role, text)``; placeholders stay in the text."""
    lines = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(
        lines,
        lambda x: F.struct(
            unescape(F.replace(F.substring_index(x, TEXT, 1), F.lit(TURN))).alias("role"),
            unescape(F.substring_index(x, TEXT, -1)).alias("text"),
        ),
    )


def read_learnt(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order, as they were before escaping."""
    return F.transform(
        spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
