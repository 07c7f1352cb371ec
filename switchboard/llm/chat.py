"""Training texts from conversations, built from Spark expressions only.

A conversation becomes messages of the form `<|im_start|>role<|im_sep|>text<|im_end|>`. Neighbouring turns of one role
share a message, divided by `<|im_next|>`. Control strings inside roles and texts get a backslash after their first
character (one more where some stand there already), which parsing takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>\n"
# What follows the first character of control strings of common chat templates: <|...|>, <s>, </s>, [INST], <<SYS>>.
CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]|</?SYS>>))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + CONTROL, "$1")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments and formatted.

    segments is an array of (text, loss) whose texts joined are formatted; loss marks what a model is trained on, the
    texts of trained_role and nothing else. Turns are sorted by turn, ties by role and text; repeated rows stay. Null
    roles and texts are empty, null turns come first, rows with a null conversation id form one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sorted_turns = F.sort_array(F.collect_list(turn)).alias("turns")
    grouped = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(sorted_turns)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def role(i: Column) -> Column:
        return F.get("turns", i).getField("role")

    def segments(item: Column, i: Column) -> Column:
        joins, ends = role(i - 1).eqNullSafe(item.role), ~role(i + 1).eqNullSafe(item.role)
        head = F.when(joins, NEXT).otherwise(F.concat(F.lit(START), escaped(item.role), F.lit(ROLE_END)))
        return F.array(segment(head, F.lit(False)), segment(escaped(item.text), item.role == trained_role),
                       segment(F.when(ends, END).otherwise(""), F.lit(False)))

    parts = grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return parts.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def parse_conversation(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order and unescaped."""

    def turns(message: Column) -> Column:
        halves = F.split(message, r"<\|im_sep\|>", 2)
        texts = F.split(F.substring_index(halves[1], END, 1), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescaped(halves[0]).alias("role"), unescaped(t).alias("text")))

    messages = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read turns and trained text back from the result, and give their sizes and checksums."""
    formatted = format_conversations(turns)
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text))
    back = formatted.select("conv_id", "formatted", parse_conversation(F.col("formatted")).alias("turns"),
                            F.array_join(loss, "").alias("trained"))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
