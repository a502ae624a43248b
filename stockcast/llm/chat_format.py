"""Chat conversations as training text: one example for every assistant turn.

A turn is written ``<s>[INST]role[/INST]text</s>``.  Control strings inside a
role or text get a backslash after their first character (and one more where
they already have some), so the template's marks are unambiguous and the
original reads back exactly.

All examples of a conversation start with the same text, so a conversation is
stored once and an example is a pair of positions in it: everything before the
reply is context, the reply alone is trainable.  ``training_examples`` writes
them out in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, BODY, STOP = "<s>[INST]", "[/INST]", "</s>"
_CONTROL = r"(?=/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any control string; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def format_conversations(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, replies)`` from rows ``(conv_id, turn, role, text)``.

    ``replies`` holds ``(turn_no, start, length)`` of every turn of
    ``reply_role``: its place among the turns and the characters of its text in
    ``formatted``, from 1.  Turns stand in the order of ``turn`` (NULL first;
    ties by role, then text), repeated rows stay, rows without a ``conv_id``
    form one conversation.  Other columns are not read.
    """
    text = escape(F.col("text").cast("string"))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    row = F.struct(
        F.col("turn").alias("turn"), role.alias("role"), text.alias("text"),
        F.concat(F.lit(ROLE), escape(role), F.lit(BODY)).alias("head"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    # Walk over the turns once, carrying the length so far.
    places = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["head"]) + F.length(t["text"]) + len(STOP)).alias("at"),
            F.concat(s["starts"], F.array(s["at"] + F.length(t["head"]) + 1)).alias("starts"),
        ),
    )["starts"]
    replies = F.filter(
        F.transform(
            F.arrays_zip(F.col("turns").alias("turn"), F.col("starts").alias("start")),
            lambda x, i: F.struct(
                (i + 1).alias("turn_no"), x["start"].alias("start"), F.length(x["turn"]["text"]).alias("length"),
                (x["turn"]["role"] == reply_role).alias("reply"),
            ),
        ),
        lambda x: x["reply"],
    )
    return chats.withColumn("starts", places).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(STOP))), "").alias("formatted"),
        F.transform(replies, lambda x: F.struct(x["turn_no"], x["start"], x["length"])).alias("replies"),
    )


def training_examples(formatted: DataFrame) -> DataFrame:
    """``(conv_id, turn_no, context, reply)``: one row for every assistant turn.

    ``context`` is all formatted text before the reply and carries no loss.
    """
    return formatted.select("conv_id", "formatted", F.explode("replies").alias("r")).select(
        "conv_id", F.col("r.turn_no").alias("turn_no"),
        F.substring("formatted", F.lit(1), F.col("r.start") - 1).alias("context"),
        F.substring("formatted", F.col("r.start"), F.col("r.length")).alias("reply"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted text says, one row per conversation.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_sha256`` and ``loss_chars`` the text of all examples' replies, in order.
    """
    pieces = F.filter(F.split("formatted", STOP), lambda p: p != "")
    body = F.lit(BODY)
    turns = F.transform(
        pieces,
        lambda p: F.concat(
            unescape(F.substring(p, F.lit(len(ROLE) + 1), F.instr(p, BODY) - len(ROLE) - 1)), F.lit("\n"),
            unescape(F.substring(p, F.instr(p, BODY) + F.length(body), F.length(p))), F.lit("\n"),
        ),
    )
    chats = formatted.select(
        "conv_id", F.size(pieces).cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    loss = (
        training_examples(formatted)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn_no", unescape(F.col("reply")).alias("reply")))).alias("parts"))
        .select(F.col("conv_id").alias("_conv"), F.array_join("parts.reply", "").alias("loss"))
    )
    text = F.coalesce("loss", F.lit(""))
    return chats.join(loss, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.length(text).cast("long").alias("loss_chars"),
        F.sha2(text, 256).alias("loss_sha256"), "formatted_chars",
    )
