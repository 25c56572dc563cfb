"""Saving and loading a built index, so other jobs answer without the corpus.

An index folder holds one version folder per save and a ``settings`` table with a row per
save: the version with everything needed to featurise queries, that is N, the bucket count,
case folding, the id column and the ordered rules. Each save writes a complete new version
first and adds its settings last; the latest row counts. So readers see either the old index
or the new one as a whole, at any moment, and a job that reads an older version can finish.
Older versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from faqlens.functions.rules import RuleSet
from faqlens.operators import features
from faqlens.operators.index import FaqIndex, idf_array

SETTINGS = "saved_at LONG, settings STRING"
PARTS = ("rows", "word_idf", "char_idf", "postings", "norms")


def save_index(index: FaqIndex, path: str) -> str:
    """Write ``index`` below ``path``; returns the version folder written."""
    spark = index.rows.sparkSession
    version = uuid.uuid4().hex
    base = f"{path.rstrip('/')}/v={version}"
    index.rows.write.parquet(f"{base}/rows")
    index.word_idf.write.parquet(f"{base}/word_idf")
    index.char_idf.write.parquet(f"{base}/char_idf")
    index.postings().write.parquet(f"{base}/postings")
    p = index.postings().groupBy(index.id_col).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    index.rows.select(index.id_col).join(p, index.id_col, "left").select(
        index.id_col, F.coalesce("norm", F.lit(0.0)).alias("norm")
    ).write.parquet(f"{base}/norms")
    settings = {
        "version": version,
        "n_docs": index.n_docs,
        "n_buckets": index.n_buckets,
        "fold_corpus_case": index.fold_corpus_case,
        "id_col": index.id_col,
        "total_nnz": index.total_nnz,
        "rule_order": index.rules.order,
        "rules": index.rules.to_rows(),
    }
    row = (time.time_ns(), json.dumps(settings, ensure_ascii=False))
    spark.createDataFrame([row], SETTINGS).coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/settings")
    return base


def _current_settings(spark: SparkSession, path: str) -> str | None:
    """The latest save's settings."""
    row = spark.read.schema(SETTINGS).json(f"{path.rstrip('/')}/settings").orderBy(F.desc("saved_at"), "settings").first()
    return row and row["settings"]


def load_index(spark: SparkSession, path: str) -> FaqIndex:
    """Load a saved index; refuses a folder without complete settings."""
    try:
        found = _current_settings(spark, path)
    except Exception as err:  # a missing folder surfaces as an analysis error
        raise ValueError(f"no saved index settings under {path}") from err
    if found is None:
        raise ValueError(f"no saved index settings under {path}")
    settings = json.loads(found)
    required = {"version", "n_docs", "n_buckets", "fold_corpus_case", "id_col", "rules", "total_nnz"}
    missing = required - settings.keys()
    if missing:
        raise ValueError(f"saved index settings lack {sorted(missing)}")
    base = f"{path.rstrip('/')}/v={settings['version']}"
    n_buckets = int(settings["n_buckets"])
    if not 0 < n_buckets <= features.MAX_BUCKETS:
        raise ValueError("saved bucket count out of range")
    word_idf = spark.read.parquet(f"{base}/word_idf")
    char_idf = spark.read.parquet(f"{base}/char_idf")
    return FaqIndex(
        rows=spark.read.parquet(f"{base}/rows"),
        word_idf=word_idf,
        char_idf=char_idf,
        n_docs=int(settings["n_docs"]),
        n_buckets=n_buckets,
        rules=RuleSet.from_rows(settings["rules"], settings.get("rule_order", "priority")),
        fold_corpus_case=bool(settings["fold_corpus_case"]),
        id_col=settings["id_col"],
        total_nnz=int(settings["total_nnz"]),
        word_idf_values=idf_array(word_idf, n_buckets),
        char_idf_values=idf_array(char_idf, n_buckets),
    )


def saved_postings(spark: SparkSession, path: str):
    """The postings table of the current saved version."""
    version = json.loads(_current_settings(spark, path))["version"]
    return spark.read.parquet(f"{path.rstrip('/')}/v={version}/postings")
