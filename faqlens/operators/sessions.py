"""Session logic: the exit word and what it cuts off.

The bot stops listening once a user types the exit word. Per session, the smallest
``seq`` of an exit message is found with a grouped ``min`` (map-side partial aggregates,
so a hot session or account never gathers into one task) and joined back to the
messages; no window has to hold a whole session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqlens.functions.text import exit_flag

EXIT_WORD = "종료"  # the word that ends a chat session

# Unicode White_Space characters, for spotting near-miss exit words.
WHITE_SPACE = "[\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def session_exits(messages: DataFrame, exit_word: str = EXIT_WORD) -> DataFrame:
    """``session_id, exit_seq``: smallest seq of an exit message, for sessions that have one."""
    return (
        messages.filter(exit_flag(F.col("text"), exit_word))
        .groupBy("session_id")
        .agg(F.min("seq").alias("exit_seq"))
    )


def with_exit_seq(messages: DataFrame, exit_word: str = EXIT_WORD) -> DataFrame:
    """Add ``exit_seq`` (null for sessions that never exit)."""
    return messages.join(session_exits(messages, exit_word), "session_id", "left")


def until_exit(messages: DataFrame, exit_word: str = EXIT_WORD) -> DataFrame:
    """Keep messages before their session's first exit; drop the exit and all after it."""
    marked = with_exit_seq(messages, exit_word)
    return marked.filter(F.col("exit_seq").isNull() | (F.col("seq") < F.col("exit_seq"))).drop("exit_seq")


def after_exit(messages: DataFrame, exit_word: str = EXIT_WORD) -> DataFrame:
    """Messages the exit cut drops that are not themselves exit messages."""
    marked = with_exit_seq(messages, exit_word)
    return marked.filter(
        (F.col("seq") > F.col("exit_seq"))
        | ((F.col("seq") == F.col("exit_seq")) & ~exit_flag(F.col("text"), exit_word))
    ).drop("exit_seq")


def near_exit(text: F.Column, exit_word: str = EXIT_WORD) -> F.Column:
    """True for texts that are not the exit word but become it once trimmed of
    surrounding white space and then of trailing ``.``, ``!`` or ``?``."""
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", "")
    bare = F.regexp_replace(trimmed, "[.!?]+\\z", "")
    return F.coalesce((lowered != F.lit(exit_word)) & (bare == F.lit(exit_word)), F.lit(False))
