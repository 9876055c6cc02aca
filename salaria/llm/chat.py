"""Conversations as training text, with a mask for the loss and a way back.

Each turn is a list of typed parts.  Text stays text; images, audio, documents and parts
of any other type become placeholders, their references and token counts recorded in the
same order.
Turns are then marked::

    <|im_start|>role
    text<|im_end|>

Marks inside texts are escaped by a backslash between ``<`` and ``|``; one more is
added where there are some already, so escaping can always be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
PARTS = "array<struct<type:string,text:string,ref:string,tokens:long>>"
ATTACHMENTS = ("image", "audio", "document")
OTHER = "other"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens"))).cast(PARTS)


def _kind(part: Column) -> Column:
    """text, image, audio, document, or other; a type's own name is never written out."""
    known = part["type"].isin("text", *ATTACHMENTS)
    return F.when(known, part["type"]).otherwise(OTHER)


def flatten_parts(parts: Column) -> Column:
    """Parts in order as one text: text escaped, everything else as ``<|type|>`` or ``<|other|>``.

    Neighbouring texts are joined before they are escaped, so no mark can be put together
    from pieces that are harmless each.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(seen: Column, part: Column) -> Column:
        is_text = _kind(part) == "text"
        text = F.concat(seen["open"], F.coalesce(part["text"], F.lit("")))
        closed = F.concat(seen["done"], escape(seen["open"]), F.lit("<|"), _kind(part), F.lit("|>"))
        return F.struct(F.when(is_text, seen["done"]).otherwise(closed).alias("done"),
                        F.when(is_text, text).otherwise("").alias("open"))

    return F.coalesce(F.aggregate(parts, start, add, lambda seen: F.concat(
        seen["done"], escape(seen["open"]))), F.lit(""))


def attachments(parts: Column) -> Column:
    """Type, reference and token count of each part but text, in the order of the placeholders."""
    return F.coalesce(F.transform(
        F.filter(parts, lambda p: _kind(p) != "text"),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                           F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))), F.array())


def format_chats(turns: DataFrame, parts_col: str = "parts", conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans``, ``attachments``, ``attachment_tokens``.

    ``loss_spans`` are the code points (end exclusive) of all turns by the role ``learn``.
    Turns go by number, null first; equal numbers by role and then text, so repeated
    rows all stay.  A null role or text is empty.  Rows without a conversation id form
    one conversation.  Other columns of ``turns`` are not read.
    """
    name = F.coalesce(F.col(role), F.lit(""))
    rendered = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), name.alias("role"),
        flatten_parts(F.col(parts_col)).alias("body"),
        attachments(F.col(parts_col)).alias("attached"))
    head = F.concat(F.lit(START), F.replace(escape("role"), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    rendered = rendered.withColumn("head", head).withColumn(
        "size", F.char_length("head") + F.char_length("body") + len(END))
    order = ["turn", "role", "body"]
    so_far = (Window.partitionBy("conversation").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rendered.withColumn("end", F.sum("size").over(so_far) - len(END))
    turn_row = F.struct("end", "turn", F.concat("head", "body", F.lit(END)).alias("marked"),
                        (F.col("end") - F.char_length("body")).alias("start"),
                        (F.col("role") == learn).alias("learned"), "attached")
    gathered = placed.groupBy("conversation").agg(
        F.array_sort(F.collect_list(turn_row)).alias("turns"))
    attached = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return gathered.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("turns", lambda t: t["marked"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"], t["end"])).alias("loss_spans"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
        .alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation, unescaped."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(marked, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(t, F.char_length(F.substring_index(t, "\n", 1)) + 2,
                             F.char_length(t) - F.char_length(F.substring_index(t, "\n", 1))
                             - 1 - len(END))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
