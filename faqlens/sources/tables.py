"""Explicit schemas and readers for the bot's tables.

Every reader takes a path; nothing here knows where data lives. Schemas are declared,
never inferred, so a changed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLIENT = T.StructType(
    [
        T.StructField("app_version", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("locale", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "suffix_rules": T.StructType(
        [
            T.StructField("rule_id", T.IntegerType()),
            T.StructField("stage", T.StringType()),
            T.StructField("suffix", T.StringType()),
            T.StructField("replacement", T.StringType()),
            T.StructField("priority", T.IntegerType()),
            T.StructField("active", T.BooleanType()),
        ]
    ),
    "qa_pairs": T.StructType(
        [
            T.StructField("qa_id", T.LongType()),
            T.StructField("question", T.StringType()),
            T.StructField("response", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("created_at", T.TimestampNTZType()),
        ]
    ),
    "qa_csv_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "chat_messages": T.StructType(
        [
            T.StructField("msg_id", T.LongType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("seq", T.IntegerType()),
            T.StructField("sent_at", T.TimestampNTZType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("channel", T.StringType()),
            T.StructField("client", CLIENT),
            T.StructField("text", T.StringType()),
        ]
    ),
    "qa_edits": T.StructType(
        [
            T.StructField("edit_id", T.LongType()),
            T.StructField("qa_id", T.LongType()),
            T.StructField("edited_at", T.TimestampNTZType()),
            T.StructField("deleted", T.BooleanType()),
            T.StructField("question", T.StringType()),
            T.StructField("response", T.StringType()),
            T.StructField("category", T.StringType()),
        ]
    ),
    "answer_writes": T.StructType(
        [
            T.StructField("msg_id", T.LongType()),
            T.StructField("written_at", T.TimestampNTZType()),
        ]
    ),
    "guest_messages": T.StructType(
        [
            T.StructField("guest_msg_id", T.LongType()),
            T.StructField("sent_at", T.TimestampNTZType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "conversations": T.StructType(
        [
            T.StructField("conv_id", T.LongType()),
            T.StructField("turn", T.LongType()),
            T.StructField("role", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "documents": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("n_chars", T.LongType()),
        ]
    ),
    "benchmark": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("text", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per msg_id. Rows sharing a msg_id are identical redeliveries.

    Because copies are identical in every column, a ``distinct`` over the projected
    columns keeps exactly one row per msg_id; it runs as a hash aggregate with map-side
    combining (a keyed ``dropDuplicates`` would need a sort-based ``first`` over the
    string columns). Projecting first keeps the shuffle narrow.
    """
    cols = columns or messages.columns
    if "msg_id" not in cols:
        cols = ["msg_id", *cols]
    return messages.select(*cols).distinct()


def utc_day(ts_col: str) -> F.Column:
    """Calendar day of a UTC timestamp without zone."""
    return F.to_date(F.col(ts_col))
