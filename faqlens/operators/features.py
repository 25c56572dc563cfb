"""Hashed term frequencies, IDF fitting and TF-IDF postings.

Buckets come from MLlib's ``HashingTF``: MurmurHash3 x86-32 of the token's UTF-8 bytes,
seed 42, with a non-negative modulus. SQL ``hash()`` treats trailing bytes differently,
so it is not used. Vectors are unwrapped into rows (``id, bucket, tf``) or per-row
arrays so that every later step is a plain join or aggregate.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A bucket-count limit keeps the broadcast idf table provably small.
MAX_BUCKETS = 1 << 22


def hashed_counts(df: DataFrame, tokens_col: str, n_buckets: int, out_col: str) -> DataFrame:
    """Add ``out_col`` = struct(indices, values) of the token counts per bucket."""
    if not 0 < n_buckets <= MAX_BUCKETS:
        raise ValueError(f"n_buckets must be in 1..{MAX_BUCKETS}")
    tmp = f"__{out_col}_vec"
    hashed = HashingTF(inputCol=tokens_col, outputCol=tmp, numFeatures=n_buckets).transform(df)
    u = F.unwrap_udt(F.col(tmp))
    return hashed.withColumn(
        out_col, F.struct(u["indices"].alias("indices"), u["values"].alias("values"))
    ).drop(tmp)


def counts_to_rows(df: DataFrame, id_cols: list[str], counts_col: str) -> DataFrame:
    """One row per (id, bucket) of a struct(indices, values) column: ``*ids, bucket, tf``."""
    return df.select(
        *id_cols,
        F.inline(
            F.arrays_zip(
                F.col(f"{counts_col}.indices").alias("bucket"),
                F.col(f"{counts_col}.values").alias("tf"),
            )
        ),
    )


def fit_idf(tf: DataFrame, n_docs: int, n_buckets: int) -> DataFrame:
    """Smoothed IDF for every bucket: ``ln((N + 1) / (doc_freq + 1))``.

    ``tf`` has one row per (id, bucket), so counting rows per bucket is the document
    frequency; the partial aggregate runs map-side. Every bucket is present, unused
    ones at ``ln(N + 1)``, so unseen query terms still count in the query norm.
    """
    spark = tf.sparkSession
    doc_freq = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    return (
        buckets.join(doc_freq, "bucket", "left")
        .select(
            "bucket",
            F.coalesce(F.col("doc_freq"), F.lit(0)).cast("long").alias("doc_freq"),
        )
        .withColumn(
            "idf",
            F.log((F.lit(float(n_docs)) + 1.0) / (F.col("doc_freq").cast("double") + 1.0)),
        )
    )


def weight_rows(tf: DataFrame, idf: DataFrame, id_cols: list[str], offset: int = 0) -> DataFrame:
    """``*ids, feature, weight`` = tf * idf, zero weights dropped, features shifted by ``offset``.

    The idf table has exactly ``n_buckets`` rows (bounded by ``MAX_BUCKETS``), so it is
    broadcast and the large side never shuffles for this join.
    """
    return (
        tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
        .select(
            *id_cols,
            (F.col("bucket") + F.lit(offset)).alias("feature"),
            (F.col("tf") * F.col("idf")).alias("weight"),
        )
        .filter(F.col("weight") != 0.0)
    )


def vector_stats(features: Column) -> tuple[Column, Column]:
    """(nnz, norm) of an array<struct<index, value>> column."""
    nnz = F.size(features).cast("int")
    sq = F.aggregate(features, F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"])
    return nnz, F.sqrt(sq)
