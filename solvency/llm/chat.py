"""Turns conversations into chat training examples, one per assistant reply.

Each assistant turn becomes an example of its own: all preceding turns are its
context and only that reply is trained on. Writing every context out would grow with
the square of a conversation's length, so an example holds its reply and names the
range of the formatted conversation that it reads before it. ``example_texts`` writes
chosen examples out in full.

Each turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. A marker inside a role or
text is escaped with a backslash after its ``<``, reversibly.

Defined results: a null role or text is empty; null turn numbers come first; equal ones are
ordered by role and text and all kept; a null conversation id is a conversation
of its own; very long conversations are streamed, never held; an empty table
gives no rows. Only the four named columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency.llm.frames import staged

START, END, TARGET_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"


def escaped(column: Column) -> Column:
    """Puts one more backslash into everything that could read as a marker."""
    return F.regexp_replace(column, r"<(\\*)\|", r"<\\$1|")


def escaped_role(column: Column) -> Column:
    """A role on one line: a line break becomes ``\\n`` and a backslash ``\\b``."""
    return escaped(F.replace(F.replace(column, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescaped(column: Column) -> Column:
    return F.regexp_replace(column, r"<\\(\\*)\|", "<$1|")


def unescaped_role(column: Column) -> Column:
    return F.replace(F.replace(unescaped(column), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as formatted, with the part of it that can be trained on.

    Rows are grouped by conversation and in turn order within each partition.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn", F.concat(head, escaped("text"), F.lit(END)).alias("formatted"),
                F.length(head).cast("bigint").alias("text_start"), (F.col("role") == TARGET_ROLE).alias("is_target"))
    )


def place_turns(formatted: DataFrame) -> DataFrame:
    """Formatted turns with ``start``, the number of characters before each in its conversation."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, offset = object(), 0
        for batch in batches:
            starts = []
            for conv_id, text in zip(batch["conv_id"], batch["formatted"], strict=True):
                if conv_id != current and not (pd.isna(conv_id) and current is None):
                    current, offset = None if pd.isna(conv_id) else conv_id, 0
                starts.append(offset)
                offset += len(text)
            yield batch.assign(start=starts)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in formatted.schema)
    return formatted.mapInPandas(place, f"{fields}, start bigint")


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of placed turns.

    An example reads the characters 0 to ``context_end`` of its formatted conversation,
    which end with the header of the reply, and then trains on ``reply`` alone.
    """
    reply = F.substring("formatted", (F.col("text_start") + 1).cast("int"), F.length("formatted") - F.col("text_start").cast("int") - len(END))
    return turns.where("is_target").select(
        "conv_id", "turn", (F.col("start") + F.col("text_start")).alias("context_end"), reply.alias("reply"))


def example_texts(turns: DataFrame, examples: DataFrame) -> DataFrame:
    """``(conv_id, context_end, text)``: examples written out in full, context and reply.

    The context is repeated for each example, so choose conversations whose length
    allows that.
    """
    own = examples.select(F.col("conv_id").alias("own_id"), "context_end", "reply")
    parts = turns.join(own, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("start") < F.col("context_end")))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "formatted"))), lambda p: p.formatted), "")
    return parts.groupBy("conv_id", "context_end").agg(text.alias("text"), F.first("reply").alias("reply")).select(
        "conv_id", "context_end", F.concat(F.substring("text", F.lit(1), F.col("context_end").cast("int")), "reply").alias("text"))


def read_back(turns: DataFrame) -> DataFrame:
    """Roles and texts of formatted turns, as they were before formatting."""
    cut = F.instr("formatted", "\n")
    body = F.substring("formatted", cut + 1, F.length("formatted") - cut - len(END))
    return turns.select(
        "conv_id", "turn", "start",
        unescaped_role(F.substring("formatted", F.lit(len(START) + 1), cut - len(START) - 1)).alias("role"),
        unescaped(body).alias("text"))


def text_digests(rows: DataFrame) -> DataFrame:
    """``(conv_id, parts, chars, sha256)`` of each conversation's ``piece`` texts, in order of ``place``.

    A digest is updated piece by piece, so no conversation is ever held whole.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "parts", "chars", "sha256"]
        current, parts, chars, state = object(), 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, piece in zip(batch["conv_id"], batch["piece"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if conv_id != current:
                    if parts:
                        done.append((current, parts, chars, state.hexdigest()))
                    current, parts, chars, state = conv_id, 0, 0, hashlib.sha256()
                parts, chars = parts + 1, chars + len(piece)
                state.update(piece.encode())
            yield pd.DataFrame(done, columns=names)
        if parts:
            yield pd.DataFrame([(current, parts, chars, state.hexdigest())], columns=names)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "piece").mapInPandas(
        digest, "conv_id bigint, parts bigint, chars bigint, sha256 string")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and digests what can be read back from turns and examples."""
    turns = staged(place_turns(format_turns(conversations)), "chat")
    piece = F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("piece")
    whole = text_digests(read_back(turns).select("conv_id", F.col("start").alias("place"), piece))
    sizes = turns.groupBy(F.col("conv_id").alias("size_id")).agg(F.sum(F.length("formatted")).alias("formatted_chars"))
    trained = text_digests(prefix_target_examples(turns).select(
        "conv_id", F.col("context_end").alias("place"), unescaped(F.col("reply")).alias("piece")))
    trained = trained.select(F.col("conv_id").alias("own_id"), F.col("chars").alias("loss_chars"), F.col("sha256").alias("loss_sha256"))
    found = whole.join(sizes, F.col("conv_id").eqNullSafe(F.col("size_id"))).join(
        trained, F.col("conv_id").eqNullSafe(F.col("own_id")), "left")
    return found.select(
        "conv_id", F.col("parts").alias("n_turns"), F.col("sha256").alias("turns_sha256"),
        F.coalesce("loss_chars", F.lit(0).cast("bigint")).alias("loss_chars"),
        F.coalesce("loss_sha256", F.sha2(F.lit(""), 256)).alias("loss_sha256"), "formatted_chars")
