"""Chat conversations as training text, with attachments and a loss mask.

A message is a list of typed parts. A visitor walks over the parts in order:
text is escaped, and an image, audio clip or document becomes a placeholder
that stands for as many tokens as its encoder produces. Everything is built
from DataFrame functions.

Template of a turn::

    <|im_start|>role
    content<|im_end|>

Control strings start with ``<|``. Inside roles and texts a backslash goes
between ``<`` (and any backslashes after it) and ``|``, so they can't occur
there, and taking one backslash away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
PARTS = "array<struct<type:string,text:string,ref:string,units:long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: Column) -> Column:
    """A message that is plain text, as a list of one part."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("ref"), none.alias("units"))).cast(PARTS)


def _body(parts: Column) -> Column:
    """The formatted text of a message. Unknown types are kept as text.

    Neighbouring texts are joined before they are escaped, as a control
    string may be spread over them.
    """

    def visit(seen: Column, part: Column) -> Column:
        attached = F.coalesce(part["type"].isin(*UNIT_TOKENS), F.lit(False))
        mark = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        done = F.when(attached, F.concat(seen["done"], escape(seen["text"]), mark)).otherwise(seen["done"])
        text = F.when(attached, F.lit("")).otherwise(F.concat(seen["text"], F.coalesce(part["text"], F.lit(""))))
        return F.struct(done.alias("done"), text.alias("text"))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def _expanded(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for (one unit if unknown)."""
    tokens = F.lit(0).cast("long")
    for kind, each in UNIT_TOKENS.items():
        tokens = F.when(part["type"] == kind, F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * each).otherwise(tokens)
    return tokens


def format_conversations(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts", trained_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``formatted`` text, ``loss_mask``,
    ``attachments`` and ``attachment_tokens``.

    Turns are ordered by ``turn_col`` (nulls first, ties by role and
    content). ``loss_mask`` lists the trained texts as ``turn`` (from 0),
    ``start`` and ``end``, in characters from the start of that turn, so
    that reading a turn never scans those before it. ``attachments`` lists
    ``turn``, ``part``, ``type``, ``ref`` and ``tokens`` in order of their
    placeholders. Null roles and texts are empty, repeated rows stay turns of
    their own, and null conversation ids are one conversation.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(PARTS))
    role = F.regexp_replace(escape(F.coalesce(F.col(role_col), F.lit(""))), "\n", NEW_LINE)
    turns = messages.select(
        F.col(conv_col).alias("_conv"),
        F.col(turn_col).alias("turn"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        _body(parts).alias("body"),
        F.coalesce(F.col(role_col) == trained_role, F.lit(False)).alias("trained"),
        F.filter(
            F.transform(
                parts,
                lambda p, i: F.struct(i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("tokens")),
            ),
            lambda a: a["tokens"] > 0,
        ).alias("files"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "head", "body", "trained", "files")))
    gathered = turns.groupBy("_conv").agg(ordered.alias("turns"))
    mask = F.transform(
        "turns",
        lambda t, i: F.struct(
            i.alias("turn"), F.length(t["head"]).alias("start"), (F.length(t["head"]) + F.length(t["body"])).alias("end"), t["trained"].alias("on")
        ),
    )
    files = F.flatten(
        F.transform(
            "turns",
            lambda t, i: F.transform(
                t["files"],
                lambda a: F.struct(i.alias("turn"), a["part"].alias("part"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens")),
            ),
        )
    )
    return gathered.select(
        F.col("_conv").alias(conv_col),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(mask, lambda m: m["on"]), lambda m: F.struct(m["turn"], m["start"], m["end"])).alias("loss_mask"),
        files.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def split_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, without their end marks."""
    return F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda s: s != "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, unescaped (the inverse of the template)."""

    def turn(segment: Column) -> Column:
        head = F.substring_index(segment, "\n", 1)
        role = F.regexp_replace(F.substring(head, len(START) + 1, 2**31 - 1), r"<\|nl\|>", "\n")
        text = F.substring(segment, F.length(head) + 2, F.length(segment))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(split_turns(formatted), turn)


def read_trained(segments: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped, in order; ``segments`` are the split turns."""
    return F.transform(
        loss_mask, lambda m: unescape(F.substring(F.get(segments, m["turn"]), m["start"] + 1, m["end"] - m["start"]))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and describe what reads back.

    ``turns_sha256`` covers role and text of all turns, ``loss_chars`` and
    ``loss_sha256`` the texts a model is trained on.
    """
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    chats = format_conversations(messages)
    read = chats.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        "loss_mask",
        split_turns(F.col("formatted")).alias("segments"),
        read_turns(F.col("formatted")).alias("turns"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    texts = read.withColumn("trained", F.array_join(read_trained(F.col("segments"), F.col("loss_mask")), ""))
    return texts.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
