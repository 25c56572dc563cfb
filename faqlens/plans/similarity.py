"""Corpus-to-corpus and comparative similarity jobs.

Near duplicates, nearest other entries and label recovery reuse the same blocked
cosine scorer as answering, with the corpus on both sides; comparisons between two
configurations (case folding, rule order) run two complete answer plans and join them
by message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.operators import answer as ans
from faqlens.operators.graph import connected_components
from faqlens.operators.index import FaqIndex
from faqlens.operators.scoring import ScoreSpec, score
from faqlens.plans.bot import trimmed_label
from faqlens.plans.retrieval import corpus_index, messages

NEAR_DUPLICATE = 0.9


def _self_queries(index: FaqIndex, rows: DataFrame | None = None) -> DataFrame:
    """Corpus rows as queries, spread over all cores: each is scored against the whole corpus."""
    rows = rows if rows is not None else index.rows
    return rows.repartition(ans.cpu_partitions(rows)).select(F.col(index.id_col).alias("src_id"), F.col(index.id_col).alias("self_id"), "wc", "cc")


def near_duplicate_pairs_of(index: FaqIndex, threshold: float = NEAR_DUPLICATE) -> DataFrame:
    """Pairs a < b of indexed rows whose cosine, rounded to 9 decimals, reaches ``threshold``."""
    spec = ScoreSpec(mode="threshold", threshold=threshold, only_greater=True)
    pairs = score(index, _self_queries(index), ["src_id"], spec)
    return pairs.select(
        F.col("src_id").alias("qa_id_a"), F.col(index.id_col).alias("qa_id_b"), "similarity"
    )


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_pairs_of(corpus_index(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the near-duplicate graph, with their size."""
    pairs = near_duplicate_pairs_of(corpus_index(spark, data_dir))
    comp = connected_components(pairs, "qa_id_a", "qa_id_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("qa_id"), F.col("component").alias("group_id"), "group_size"
    )


def _best_other(index: FaqIndex, rows: DataFrame | None = None) -> DataFrame:
    """For each row, the best other row (self excluded): ``src_id, <id>, similarity``."""
    spec = ScoreSpec(exclude_self=True)
    return score(index, _self_queries(index, rows), ["src_id"], spec, corpus_rows=rows).filter(F.col("rank") == 1)


def corpus_self_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    index = corpus_index(spark, data_dir)
    best = _best_other(index)
    resp = index.rows.select("qa_id", "response")
    return (
        best.join(resp.withColumnRenamed("qa_id", "src_id").withColumnRenamed("response", "r_a"), "src_id")
        .join(resp.withColumnRenamed("response", "r_b"), "qa_id")
        .select(
            F.col("src_id").alias("qa_id"),
            F.col("qa_id").alias("best_qa_id"),
            "similarity",
            (F.col("r_a") == F.col("r_b")).alias("same_response"),
        )
    )


def _labelled_index(spark, data_dir) -> tuple[FaqIndex, DataFrame]:
    index = corpus_index(spark, data_dir, extra_cols=("category",))
    labelled = index.rows.withColumn("label", trimmed_label(F.col("category"))).filter(F.col("label").isNotNull())
    return index, labelled


def category_knn_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out nearest-neighbour label accuracy per true label."""
    index, labelled = _labelled_index(spark, data_dir)
    best = _best_other(index, labelled)
    labels = labelled.select("qa_id", "label")
    joined = best.join(labels.withColumnRenamed("qa_id", "src_id").withColumnRenamed("label", "truth"), "src_id").join(
        labels.withColumnRenamed("label", "predicted"), "qa_id"
    )
    out = joined.groupBy(F.col("truth").alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("predicted") == F.col("truth"), 1)).alias("n_correct")
    )
    # labelled rows with no other labelled row still count in n
    totals = labels.groupBy(F.col("label").alias("category")).agg(F.count(F.lit(1)).alias("n_all"))
    return totals.join(out, "category", "left").select(
        "category",
        F.col("n_all").alias("n"),
        F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
        (F.coalesce("n_correct", F.lit(0)) / F.col("n_all")).alias("accuracy"),
    )


def message_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message labelled with the editor label of its nearest labelled entry."""
    index, labelled = _labelled_index(spark, data_dir)
    msgs = messages(spark, data_dir).filter(F.col("text").isNotNull())
    best = ans.message_matches(index, msgs, corpus_rows=labelled)
    return best.join(labelled.select("qa_id", F.col("label").alias("category")), "qa_id").select(
        "msg_id", "category", "qa_id", "similarity"
    )


def _best(spark, data_dir, **index_kw) -> DataFrame:
    index = corpus_index(spark, data_dir, **index_kw)
    msgs = messages(spark, data_dir).filter(F.col("text").isNotNull())
    return ans.message_matches(index, msgs).select("msg_id", "qa_id", "similarity")


def _changed(a: DataFrame, b: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    qa_a, s_a, qa_b, s_b = names
    return (
        a.select("msg_id", F.col("qa_id").alias(qa_a), F.col("similarity").alias(s_a))
        .join(b.select("msg_id", F.col("qa_id").alias(qa_b), F.col("similarity").alias(s_b)), "msg_id")
        .filter(F.col(qa_a) != F.col(qa_b))
        .select("msg_id", qa_a, s_a, qa_b, s_b)
    )


def case_folding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose answer changes when corpus questions are lower-cased too."""
    return _changed(
        _best(spark, data_dir),
        _best(spark, data_dir, fold_corpus_case=True),
        ("qa_id_kept", "similarity_kept", "qa_id_folded", "similarity_folded"),
    )


def rule_order_answer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose answer changes when rules run in rule_id order instead of priority."""
    return _changed(
        _best(spark, data_dir),
        _best(spark, data_dir, order="rule_id"),
        ("qa_id_priority", "similarity_priority", "qa_id_rule_id", "similarity_rule_id"),
    )
