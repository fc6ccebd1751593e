"""Training examples from conversations: one per assistant turn, with all turns before it as context.

Only the last reply of an example is trainable; its place is given in code points.  Turns
are written with the control strings below, and a backslash goes into any control string
(and before any backslash) of a role or text, so that every example can be read back.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is OPEN role SAYS text CLOSE.
OPEN, SAYS, CLOSE = "[INST]", "[/INST]", "</s>"


def escaped(text: Column) -> Column:
    """`text` without control strings; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for mark in (OPEN, SAYS, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_targets(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of `conversations` (conv_id, turn, role, text).

    Returns conv_id, target (the turn's place in its conversation, from 1), text, and
    loss_start and loss_end, the code points of `text` that are trained on (end exclusive).
    Turns after the last reply, or a conversation without one, give a last example with an
    empty loss span, so that no turn is lost.  Turns are ordered by turn, then role, then
    text; repeated rows stay; rows with a null conv_id form one conversation.  Other
    columns are ignored, and an empty table gives no examples.
    """
    written = lambda x: F.concat(F.lit(OPEN), escaped(x["role"]), F.lit(SAYS), escaped(x["text"]), F.lit(CLOSE))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    targets = F.filter(
        F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1)["role"].eqNullSafe("assistant") | (i == F.size("turns"))
    )
    each = turns.select("conv_id", F.transform("turns", written).alias("pieces"), "turns.role", F.explode(targets).alias("target"))
    text = F.array_join(F.slice("pieces", 1, F.col("target")), "")
    reply = F.element_at("role", F.col("target")).eqNullSafe("assistant")
    size = F.length(F.element_at("pieces", F.col("target"))) - len(OPEN + "assistant" + SAYS + CLOSE)
    end = F.length("text") - len(CLOSE)
    return each.select("conv_id", "target", text.alias("text"), F.when(reply, size).otherwise(0).alias("size")).select(
        "conv_id", "target", "text", (end - F.col("size")).alias("loss_start"), end.alias("loss_end")
    )


def read_targets(examples: DataFrame) -> DataFrame:
    """Conversations and trained replies, read back from the text of their `examples`.

    Returns conv_id, turns (role and text of each, from the longest example), replies (the
    text under each loss span, in order) and formatted_chars (of all examples).
    """
    reply = F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    parts = F.split(F.substr("longest", F.lit(1), F.length("longest") - len(CLOSE)), CLOSE)

    def turn(x: Column) -> Column:
        at = F.position(F.lit(SAYS), x)
        role, text = F.substr(x, F.lit(len(OPEN) + 1), at - len(OPEN) - 1), F.substr(x, at + len(SAYS))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "target").alias("longest"),
            F.array_sort(F.collect_list(F.struct("target", unescaped(reply).alias("reply")))).alias("replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select("conv_id", F.transform(parts, turn).alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of what the examples of each conversation say and train on, read back from them."""
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read_targets(prefix_targets(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
