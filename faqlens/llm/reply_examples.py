"""Format conversations for training and unfold each assistant reply into its own example.

A conversation becomes one transcript: ``<|role:NAME|>TEXT<|end|>`` for each turn. Inside
names and texts a backslash is written ``\\s``, the control opener ``<|`` is written ``\\l``,
and in names ``|`` is written ``\\p``, so no text can pose as a marker and every text can be
read back unchanged.

Each assistant turn is one example: all earlier turns are its context and only the reply is
trainable. An example names its context by length, as the first ``context_chars`` characters
of the transcript, because spelling out every prefix takes space that grows with the square
of a conversation's length; ``spell_out`` does so where the prompts themselves are wanted.

Turns follow ``turn``, then role and text; nulls come first. A null role or text is empty,
repeated rows are repeated turns, and rows with a null ``conv_id`` form one conversation.
A conversation without replies has no example but keeps its transcript. Other columns are
not read. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET_ROLE = "assistant"
ROLE, BODY, END = "<|role:", "|>", "<|end|>"
#: Written form of each control string, in the order of writing; reading goes backwards.
ESCAPES = (("\\", "\\s"), ("<|", "\\l"))
NAME_ESCAPES = (*ESCAPES, ("|", "\\p"))


def _escape(value: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, written in escapes:
        value = F.replace(value, F.lit(plain), F.lit(written))
    return value


def _unescape(value: Column) -> Column:
    for plain, written in reversed(NAME_ESCAPES):
        value = F.replace(value, F.lit(written), F.lit(plain))
    return value


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, transcript``: one row per conversation, from ``conv_id, turn, role, text``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.concat(F.lit(ROLE), _escape(role, NAME_ESCAPES), F.lit(BODY), _escape(text, ESCAPES), F.lit(END))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), written.alias("written"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.array_join("turns.written", "").alias("transcript"))


def read_turns(transcripts: DataFrame) -> DataFrame:
    """Every turn of every transcript: ``conv_id, position, role, text, context_chars, end_chars, trainable``.

    The turn takes the transcript's characters from ``context_chars`` to ``end_chars``. Rows with ``trainable`` are the examples. The text is unescaped.
    """
    written = F.split("transcript", r"<\|end\|>")
    turns = transcripts.select("conv_id", F.posexplode(written).alias("position", "written")).filter("written <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("written") + len(END)
    body = F.instr("written", BODY)
    role = _unescape(F.substring("written", F.lit(len(ROLE) + 1), body - len(ROLE) - 1))
    return turns.select(
        "conv_id",
        "position",
        role.alias("role"),
        _unescape(F.substring("written", body + len(BODY), F.length("written"))).alias("text"),
        (F.sum(size).over(so_far) - size).alias("context_chars"),
        F.sum(size).over(so_far).alias("end_chars"),
        (role == TARGET_ROLE).alias("trainable"),
    )


def reply_examples(transcripts: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, position, context_chars, reply``."""
    return read_turns(transcripts).filter("trainable").select("conv_id", "position", "context_chars", F.col("text").alias("reply"))


def spell_out(examples: DataFrame, transcripts: DataFrame) -> DataFrame:
    """The examples with their context as ``prompt``, which ends where the reply's text begins."""
    opened = F.concat(F.left("transcript", "context_chars"), F.lit(f"{ROLE}{TARGET_ROLE}{BODY}"))
    whole = transcripts.select(F.col("conv_id").alias("of"), "transcript")
    return examples.join(whole, F.col("conv_id").eqNullSafe(F.col("of"))).select(*examples.columns, opened.alias("prompt"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatting keeps of each conversation, read back from the transcripts.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` covers the trainable text of all examples in order. ``n_examples`` and
    ``context_chars`` count the examples and the characters of all their contexts.
    """
    transcripts = format_conversations(turns)
    line = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    whole = read_turns(transcripts).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"),
        F.max("end_chars").alias("formatted_chars"),
    )
    trained = reply_examples(transcripts).groupBy(F.col("conv_id").alias("of")).agg(
        F.count("*").alias("n_examples"),
        F.sort_array(F.collect_list(F.struct("position", "reply"))).alias("replies"),
        F.sum(F.length("reply")).alias("loss_chars"),
        F.sum("context_chars").alias("context_chars"),
    )
    none = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return whole.join(trained, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("lines.line", ""), 256).alias("turns_sha256"),
        none("loss_chars"),
        F.sha2(F.coalesce(F.array_join("replies.reply", ""), F.lit("")), 256).alias("loss_sha256"),
        "formatted_chars",
        none("n_examples"),
        none("context_chars"),
    )
