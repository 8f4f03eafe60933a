"""Chat formatting: conversations as training text, by Spark expressions only.

The turns of a conversation are sorted, neighbours with the same role share a
message, and the messages are written with four marks:

    <|role|>user<|text|>first question<|more|>second question<|end|>

``<|`` never stands inside a role or a text: there a backslash comes between
the two characters (and one more where backslashes were between them already),
so marks that a text quotes stay text and :func:`read_chats` gets every turn
back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, MORE, END = "<|role|>", "<|text|>", "<|more|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted) for each conversation of
    ``turns(conv_id, turn, role, text)``.

    ``segments`` is ``formatted`` in pieces ``(text, loss)``; a model learns
    from those with ``loss``, which are the assistant's texts. Null roles and
    texts count as empty. Turns with the same number are ordered by role and
    text, repeated rows stay, and rows without a ``conv_id`` are one
    conversation. Other columns are ignored; an empty table gives an empty one."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A message starts where the role changes and ends where the next one starts.
    places = F.sequence(F.lit(1), F.size("turns"))
    new = F.filter(places, lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    chats = chats.withColumn("starts", new)
    messages = F.transform(
        "starts",
        lambda first, k: F.slice("turns", first, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - first),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(message: Column) -> Column:
        role = F.get(message, F.lit(0))["role"]
        head = F.concat(F.lit(ROLE), escaped(role), F.lit(TEXT))
        texts = F.transform(message, lambda t, i: F.array(
            segment(F.when(i == 0, head).otherwise(F.lit(MORE)), F.lit(False)),
            segment(escaped(t["text"]), role == LEARNED_ROLE),
        ))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    chats = chats.select("conv_id", F.flatten(F.transform(messages, written)).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def turns(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>|<\|more\|>|<\|end\|>", -1)
        role = unescaped(F.get(parts, F.lit(0)))
        texts = F.slice(parts, F.lit(2), F.size(parts) - 2)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    messages = F.split(formatted, r"<\|role\|>", -1)
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages) - 1), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what reading its formatted text gives back: the number
    of turns and a digest of them, and length and digest of the learned text."""
    chats = format_chats(turns).withColumn("read", read_chats(F.col("formatted")))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    chats = chats.withColumn("learned", F.array_join(learned, ""))
    return chats.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
