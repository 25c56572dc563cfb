"""Deal documents out to shards of a bounded size by extendible hashing.

A directory maps prefixes of a document's hash to shards. It starts as one shard, and only
shards over the byte limit split, each on its next hash bit, so shards stay near the limit
while a document's place depends on nothing but the documents that share its prefix.

The hash's upper bits come from ``doc_id``; the lower ones from the row, so that even one id
on a third of all rows is split. A single text over the limit is a shard of its own. A null
text has no bytes. Only ``doc_id`` and ``text`` decide where a document goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.sources.storage import materialize

SHARD_BYTES = 64 << 20
#: A document's bytes beside its text.
ROW_BYTES = 16
ID_BITS = 40
#: Levels of the directory that one pass over the rows settles.
LEVELS = 16


def _prefix(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a 64-bit hash, the others cleared."""
    return F.when(F.lit(depth) == 0, F.lit(0)).otherwise(F.call_function("shiftleft", F.call_function("shiftrightunsigned", bits, (64 - F.lit(depth)).cast("int")), (64 - F.lit(depth)).cast("int")))


def shard_directory(rows: DataFrame, limit: int, top: int) -> DataFrame:
    """``cell, depth, shard_bytes, shard_docs`` for hash prefixes of ``top + LEVELS`` bits.

    ``depth`` is that of the first shard above a cell that meets the limit, and null where even
    the cell is over it.
    """
    bottom = min(64, top + LEVELS)
    cells = rows.groupBy(_prefix(F.col("bits"), bottom).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"))
    above = cells.select("*", F.explode(F.sequence(F.lit(top), F.lit(bottom))).alias("depth")).withColumn("prefix", _prefix(F.col("cell"), F.col("depth")))
    sums = above.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
    fits = sums.filter((F.col("shard_bytes") <= limit) | (F.col("depth") == 64) | (F.col("shard_docs") == 1))
    found = above.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"], "left")
    first = F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "shard_bytes", "shard_docs")))
    return found.groupBy("cell").agg(first.alias("shard")).select("cell", "shard.*")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, bytes, shard, depth, shard_bytes, shard_docs`` for every row of ``docs``.

    ``shard`` is the hash prefix in binary digits, empty for the only shard.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    # Row numbers are fixed by the checkpoint before anything depends on them.
    rows = materialize(docs.select("doc_id", size.alias("bytes"), F.monotonically_increasing_id().alias("row")))
    of_id = _prefix(F.xxhash64("doc_id"), ID_BITS)
    pending = rows.select("doc_id", "bytes", of_id.bitwiseOR(F.call_function("shiftrightunsigned", F.xxhash64("row"), F.lit(ID_BITS))).alias("bits"))
    done: DataFrame | None = None
    for top in range(0, 64, LEVELS):
        directory = materialize(shard_directory(pending, limit, top))
        placed = pending.withColumn("cell", _prefix(F.col("bits"), min(64, top + LEVELS))).join(directory, "cell")
        settled = placed.filter("depth is not null").select("doc_id", "bytes", F.left(F.lpad(F.bin("bits"), 64, "0"), "depth").alias("shard"), "depth", "shard_bytes", "shard_docs")
        done = settled if done is None else done.unionByName(settled)
        if directory.filter("depth is null").isEmpty():
            break
        pending = placed.filter("depth is null").select("doc_id", "bytes", "bits")
    return done


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write all columns of ``docs``, whose ids must be unique, as one Parquet folder per shard."""
    shards = assign_shards(docs, limit).select("doc_id", "shard")
    docs.join(shards, "doc_id").repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
