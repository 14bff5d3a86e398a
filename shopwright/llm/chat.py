"""Conversations of typed content parts, written out as training text.

A turn holds parts: text, images, sound or documents. Every part is visited in its
order and flattened: text stands as it is, any other part becomes a placeholder such
as ``<image>``. The n-th placeholder of a conversation belongs to the n-th row of its
``attachments``, which keeps the part's reference and the number of tokens that a
model puts in the placeholder's place.

A turn is written as ``<turn ROLE>``, its parts, and ``</turn>``, with line feeds between
them and at the end. Control strings inside texts get a backslash in front. Markers and
placeholders follow a line feed, never a backslash, so they can't be mixed up, and taking
the backslash away gives the text back.

The result is a list of segments, each learned from or not. Joined, they are the whole
training text. Only texts of the roles that are learned count for the loss: no markers,
no placeholders.

Everything is built from SQL functions. Edge cases: null texts are empty; a turn without
parts is an empty turn; a part of an unknown or null type is taken as text; a null role is
an empty name; sizes that an attachment lacks count as zero, and it takes one token at
least. Turns are ordered by number, null first; equal numbers by role, then by content;
repeated rows are turns of their own. Rows without a ``conv_id`` form one conversation.
A conversation becomes one value, so it must stay below Spark's 2 GB for a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A content part. Width and height are in pixels, ``seconds`` is for sound, ``pages`` for documents.
PART = ("struct<type:string,text:string,reference:string,"
        "width:int,height:int,seconds:double,pages:int>")
#: Roles whose texts are learned.
LEARNED = ("assistant",)
#: A token stands for a square of this many pixels a side.
IMAGE_PATCH = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024

SEGMENTS = "array<struct<text:string,learned:boolean>>"
ATTACHMENTS = ("image", "audio", "document")
TURN_END = "\n</turn>\n"
_CONTROL = "(</?turn|<image>|<audio>|<document>)"


def text_part(text: Column) -> Column:
    """``text`` as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in (
                                ("reference", "string"), ("width", "int"), ("height", "int"),
                                ("seconds", "double"), ("pages", "int"))]))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENTS), F.lit(False))


def _visited(part: Column) -> Column:
    """What a part leaves in the text."""
    return (F.when(_is_attachment(part), F.concat(F.lit("<"), part["type"], F.lit(">")))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))))


def _tokens(part: Column) -> Column:
    """How many tokens an attachment takes."""
    def size(name: str) -> Column:
        return F.coalesce(part[name], F.lit(0))

    patches = F.ceil(size("width") / IMAGE_PATCH) * F.ceil(size("height") / IMAGE_PATCH)
    needed = (F.when(part["type"] == "image", patches)
              .when(part["type"] == "audio", F.ceil(size("seconds") * TOKENS_PER_SECOND))
              .otherwise(size("pages").cast("long") * TOKENS_PER_PAGE))
    return F.greatest(F.lit(1), needed).cast("long")


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """(conv_id, segments, attachments, attachment_tokens) of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART``.
    ``segments`` holds (text, learned); ``attachments`` holds (turn, type, reference,
    tokens) in the order of the placeholders.
    """
    role = F.coalesce("role", F.lit(""))
    counts = role.isin(*learned)
    parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learned"))

    never = F.lit(False)
    written = F.concat(
        F.array(segment(F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n")), never)),
        F.flatten(F.transform(parts, lambda p, i: F.concat(
            F.when(i > 0, F.array(segment(F.lit("\n"), never))).otherwise(F.array().cast(SEGMENTS)),
            F.array(segment(_visited(p), counts & ~_is_attachment(p)))))),
        F.array(segment(F.lit(TURN_END), never)))
    attached = F.transform(F.filter(parts, _is_attachment), lambda p: F.struct(
        F.col("turn"), p["type"].alias("type"), p["reference"].alias("reference"), _tokens(p).alias("tokens")))
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), written.alias("segments"), attached.alias("attachments"))))
    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.flatten("turns.segments").alias("segments"),
                    F.flatten("turns.attachments").alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"])))


def joined(segments: Column) -> Column:
    """The training text of a list of segments."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """The turns of a training text, as (role, text); placeholders stay in the texts."""
    turns = F.split(text, TURN_END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, "^<turn ([^>]*)>\n", 1)).alias("role"),
        unescape(F.substr(turn, F.locate("\n", turn) + 1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
