"""Turn raw documents into encoded training text, in five stages.

Toxic documents go, then exact copies, then near duplicates; what stays is mixed from its
sources to their target weights and encoded into pieces. Every stage works on all that the
one before it kept, which is written as Parquet in between, so a lost stage resumes from the
last one written.

Columns are those of the documents table up to the mix, and any others it has. Rows that repeat
a document, its id, source and text, are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.llm.exact_duplicates import exact_duplicates
from faqlens.llm.near_duplicates import near_duplicate_groups
from faqlens.llm.piece_lattice import encode_texts, load_pieces
from faqlens.llm.source_mix import mix_sources
from faqlens.llm.toxicity import TOXIC_FROM, score_toxicity
from faqlens.sources.storage import materialize, sent_if_small, write_table

#: An id may be missing or repeated, so decisions name a document by its id, source and text.
KEY = "struct(doc_id, source, xxhash64(text) AS text)"


def keyed(docs: DataFrame) -> DataFrame:
    """Whole ``row``s beside their ``key``, out of the way of any column name."""
    return docs.selectExpr("struct(*) AS row", f"{KEY} AS key")


def named_by_key(docs: DataFrame) -> DataFrame:
    """What the operators read, with the key as ``doc_id``."""
    return docs.selectExpr(f"{KEY} AS doc_id", "text", "source")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text scores below the toxicity threshold."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    scored = score_toxicity(rows, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.filter(F.col("toxicity") < TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with identical text, the one with the largest id."""
    gone = exact_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("of"), "text_sha256").distinct()
    gone = sent_if_small(materialize(gone))
    same_text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == gone["text_sha256"]
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["of"]) & same_text, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates (five-word shingles, 80 % in common), the smallest id."""
    gone = near_duplicate_groups(named_by_key(docs)).filter("not kept").select(F.col("doc_id").alias("of")).distinct()
    return keyed(docs).join(sent_if_small(materialize(gone)), F.col("key") == F.col("of"), "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's budget takes them."""
    taken = mix_sources(named_by_key(docs)).filter("copies > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies"))
    chosen = keyed(docs).join(sent_if_small(materialize(taken)), F.col("key") == F.col("of"))
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, with its next best segmentations."""
    return encode_texts(docs, load_pieces())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
