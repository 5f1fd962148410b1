"""Chat formatting by prefix-target expansion: every assistant turn becomes a training example of its own.

An example's text holds all turns up to one assistant turn, and only that reply is
trainable. Turns that no reply follows close the conversation in one more example
without a trainable part, so that the examples of a conversation hold all of it.

Each turn is written as `<|turn|>ROLE<|says|>TEXT<|end|>` and a line break. In roles
and texts every `<` is followed by an added `_`, so none of them can hold a marker,
and `unescape` gives back exactly what was said.

Results for unusual rows: null roles and texts are empty ones; rows of equal turn
come in order of role and text, null turns first; repeated rows are repeated turns;
a null conversation id is an id like any other; further columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import filled

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<_"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<_"), F.lit("<"))


def training_examples(turns: DataFrame, conv_id="conv_id", turn="turn", role="role", text="text") -> DataFrame:
    """Rows (conv_id, example, text, loss_start, loss_chars, whole).

    `loss_start` and `loss_chars` mark the trainable reply in code points of the
    formatted text; `whole` marks the example that holds the entire conversation.
    """
    rows = turns.select(
        turns[conv_id].alias("conv_id"),
        F.struct(turns[turn].alias("turn"), filled(turns[role]).alias("role"), filled(turns[text]).alias("text")).alias("t"),
    )
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    talks = talks.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(
            F.lit(TURN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END))).alias("parts"),
        F.transform("turns", lambda t: F.when(t["role"] == ASSISTANT, F.length(escape(t["text"])))).alias("replies"),
    )
    last = F.size("parts") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("replies", i).isNotNull() | (i == last))
    examples = talks.select("conv_id", "parts", "replies", F.posexplode(ends).alias("example", "at"))
    examples = examples.select(
        "conv_id", "example",
        F.array_join(F.slice("parts", 1, F.col("at") + 1), "").alias("text"),
        F.get("replies", F.col("at")).alias("reply"),
        (F.col("at") == last).alias("whole"),
    )
    return examples.select(
        "conv_id", "example", "text",
        F.when(F.col("reply").isNotNull(), F.length("text") - len(END) - F.col("reply")).alias("loss_start"),
        F.coalesce("reply", F.lit(0)).alias("loss_chars"),
        "whole",
    )


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The reply under an example's loss mask, as it was said; null without one."""
    return unescape(F.substring(text, loss_start + 1, loss_chars))


def read_turns(text: Column) -> Column:
    """An array of (role, text) read back from a formatted conversation."""
    turns = F.filter(F.split(text, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text"),
    ))


def digest(examples: DataFrame) -> DataFrame:
    """One row per conversation: hashes and lengths of what its examples hold, read back from their texts."""
    said = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    reply = trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    read = examples.select(
        "conv_id", "example",
        F.when(F.col("whole"), said).alias("said"),
        F.coalesce(reply, F.lit("")).alias("reply"),
        F.length("text").alias("chars"),
    )
    read = read.groupBy("conv_id").agg(
        F.max("said").alias("said"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "reply")))["reply"], "").alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
