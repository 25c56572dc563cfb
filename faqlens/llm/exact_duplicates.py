"""Find documents with identical text, however many copies there are.

Copies meet in three steps, each of which compares the whole text beside its SHA-256 digest:
within every input partition, then within groups of one digest, then, for a digest so common
that its group is salted, the salted groups' winners among each other. The first step keeps
most copies from being shuffled, the salt keeps a text that fills a third of the table from
meeting in one task, and every text is shuffled once at most. The row ids of a common text
never meet; only its winners do.

A null text counts as empty. Of equal texts the row with the largest ``doc_id`` stays; a null
id stays only if all its copies' ids are null. Repeated rows with one id are copies that all
carry the id that stays. Only ``doc_id`` and ``text`` are read. Everything here is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digests on more than this share of all rows are salted, so there are at most so many.
MOST_COMMON = 20_000
LEAST_COMMON_COPIES = 1_000
#: A salted group lists the ids of its copies, about this many at most.
IDS_PER_GROUP = 500_000
LEAST_SALTS = 32


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``."""
    rows = docs.count()
    salts = max(LEAST_SALTS, rows // IDS_PER_GROUP)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"))
    common = texts.groupBy("digest").count().filter(F.col("count") > max(LEAST_COMMON_COPIES, rows // MOST_COMMON))
    # At most MOST_COMMON digests can pass that filter.
    marked = texts.join(F.broadcast(common.select("digest", F.lit(True).alias("common"))), "digest", "left")
    salt = F.when(F.col("common"), F.pmod(F.spark_partition_id(), F.lit(salts)) + 1).otherwise(0)
    grouped = marked.select("doc_id", "text", "digest", salt.alias("salt")).groupBy("digest", "text", "salt").agg(F.collect_list(F.struct("doc_id")).alias("ids"))
    groups = grouped.select("digest", "text", "salt", F.array_max("ids").alias("winner"), "ids")

    met = (
        groups.filter("salt > 0")
        .groupBy("digest", "text")
        .agg(F.max("winner").alias("keep"), F.sum(F.size("ids")).alias("copies"), F.collect_list(F.struct("salt", "winner")).alias("members"))
        .select(F.col("digest").alias("of"), "keep", "copies", F.inline("members"))
    )
    same = (F.col("digest") == F.col("of")) & (F.col("g.salt") == F.col("m.salt")) & F.col("g.winner").eqNullSafe(F.col("m.winner"))
    salted = groups.filter("salt > 0").drop("text").alias("g").join(met.alias("m"), same).select("digest", "keep", "copies", "ids")
    alone = groups.filter("salt = 0").select("digest", F.col("winner").alias("keep"), F.size("ids").cast("long").alias("copies"), "ids")
    return alone.unionByName(salted).select("digest", "keep", "copies", F.inline("ids")).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep.doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
