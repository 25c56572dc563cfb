"""Audits of the corpus, the rule table and the hashed feature space.

These reports help editors keep the corpus and rules healthy: entries the index drops
or shadows, duplicate questions, how often each rule fires, where rule order changes
results, user words the corpus never covers, and how hashing blurs terms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.functions.rules import ENDING, PARTICLE, STAGES
from faqlens.operators import features
from faqlens.operators.index import normalised_corpus
from faqlens.plans.retrieval import corpus_index, messages, rules_of
from faqlens.sources.tables import distinct_messages, read_table, utc_day


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus entry, issues the index will meet: null question or response, shadowed."""
    rules = rules_of(spark, data_dir)
    qa = normalised_corpus(read_table(spark, data_dir, "qa_pairs"), rules)
    first = (
        qa.filter(F.col("question").isNotNull())
        .groupBy("question_norm")
        .agg(F.min("qa_id").alias("first_id"))
    )
    shadowed = qa.join(first, "question_norm").filter(F.col("qa_id") > F.col("first_id"))
    return _union_all(
        [
            qa.filter(F.col("question").isNull()).select("qa_id", F.lit("null_question").alias("issue")),
            qa.filter(F.col("response").isNull()).select("qa_id", F.lit("null_response").alias("issue")),
            shadowed.select("qa_id", F.lit("shadowed").alias("issue")),
        ]
    )


def validate_suffix_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule rows that would behave surprisingly, one row per (rule_id, issue)."""
    r = read_table(spark, data_dir, "suffix_rules")
    dup = (
        r.filter(F.col("active"))
        .groupBy("stage", "suffix")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )
    dup_rows = r.filter(F.col("active")).join(dup, ["stage", "suffix"], "left_semi")
    return _union_all(
        [
            r.filter(F.col("stage").isNull() | ~F.col("stage").isin(*STAGES)).select(
                "rule_id", F.lit("bad_stage").alias("issue")
            ),
            r.filter(F.col("suffix").isNull() | (F.length("suffix") == 0)).select(
                "rule_id", F.lit("empty_suffix").alias("issue")
            ),
            dup_rows.select("rule_id", F.lit("duplicate_suffix").alias("issue")),
            r.filter(F.col("replacement").isNull()).select("rule_id", F.lit("null_replacement").alias("issue")),
            r.filter(~F.col("active")).select("rule_id", F.lit("inactive").alias("issue")),
        ]
    )


def duplicate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed entries whose normalised questions are identical; only the lowest id answers."""
    rules = rules_of(spark, data_dir)
    qa = normalised_corpus(read_table(spark, data_dir, "qa_pairs").filter(F.col("question").isNotNull()), rules)
    groups = qa.groupBy("question_norm").agg(
        F.min("qa_id").alias("group_qa_id"), F.count(F.lit(1)).cast("int").alias("group_size")
    ).filter(F.col("group_size") >= 2)
    heads = qa.select(F.col("qa_id").alias("group_qa_id"), F.col("response").alias("group_response"))
    return (
        qa.join(groups, "question_norm")
        .join(heads, "group_qa_id")
        .select(
            "qa_id",
            "question_norm",
            "group_qa_id",
            "group_size",
            (F.col("response") == F.col("group_response")).alias("same_response"),
        )
    )


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many question words each rule rewrote during normalisation.

    The fold is rebuilt step by step; before each rule, ``regexp_count`` counts the
    words that end with its suffix at that point. The per-rule counts are summed in
    one aggregate over the corpus, then matched to every rule row.
    """
    rules = rules_of(spark, data_dir)
    df = read_table(spark, data_dir, "qa_pairs").filter(F.col("question").isNotNull()).select(
        F.col("question").alias("s0")
    )
    # one projection per step keeps each intermediate string a column, so the counts
    # reference it instead of repeating the whole fold
    counts, step = [], 0
    for stage in (PARTICLE, ENDING):
        df = df.select(text.stage_start(F.col(f"s{step}")).alias(f"s{step}"), *[c for c in df.columns if c.startswith("h")])
        for rule in rules.stage(stage):
            cur = F.col(f"s{step}")
            hit = F.regexp_count(cur, F.lit(text.suffix_pattern(rule))) if text.rule_applies(rule) else F.lit(0)
            counts.append((rule.rule_id, f"h{step}"))
            df = df.select(
                text.apply_rule(cur, rule).alias(f"s{step + 1}"),
                hit.alias(f"h{step}"),
                *[c for c in df.columns if c.startswith("h")],
            )
            step += 1
    all_rules = read_table(spark, data_dir, "suffix_rules").select("rule_id", "stage", "suffix")
    if not counts:
        return all_rules.withColumn("hits", F.lit(0).cast("long"))
    totals = df.agg(*[F.sum(c).alias(f"r{i}") for i, (_, c) in enumerate(counts)])
    stacked = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(rid).alias("rule_id"), F.col(f"r{i}").cast("long").alias("hits"))
                    for i, (rid, _) in enumerate(counts)
                ]
            )
        )
    )
    # a rule id appears once per position it runs at; sum in case of repeats
    per_rule = stacked.groupBy("rule_id").agg(F.sum("hits").alias("hits"))
    return all_rules.join(F.broadcast(per_rule), "rule_id", "left").select(
        "rule_id", "stage", "suffix", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )


def rule_order_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose normalised form differs between priority order and rule_id order."""
    by_priority = rules_of(spark, data_dir, "priority")
    by_id = rules_of(spark, data_dir, "rule_id")
    msgs = messages(spark, data_dir).filter(F.col("text").isNotNull())
    lowered = msgs.withColumn("query_lower", text.fold_case(F.col("text")))
    out = lowered.select(
        "msg_id",
        "query_lower",
        text.normalise(F.col("query_lower"), by_priority).alias("norm_priority"),
        text.normalise(F.col("query_lower"), by_id).alias("norm_rule_id"),
    )
    return out.filter(F.col("norm_priority") != F.col("norm_rule_id"))


def repeat_questions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users asking the same normalised question more than once."""
    rules = rules_of(spark, data_dir)
    msgs = distinct_messages(
        read_table(spark, data_dir, "chat_messages"), ["msg_id", "user_id", "session_id", "sent_at", "text"]
    ).filter(F.col("text").isNotNull())
    normed = msgs.withColumn("query_norm", text.normalise(text.fold_case(F.col("text")), rules))
    return (
        normed.groupBy("user_id", "query_norm")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.countDistinct("session_id").alias("n_sessions"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter(F.col("n_messages") >= 2)
    )


def approx_distinct_questions_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day, exact message count and a HyperLogLog++ estimate of distinct questions.

    With a relative standard deviation of 1% the estimate stays well inside 5%.
    """
    rules = rules_of(spark, data_dir)
    msgs = distinct_messages(read_table(spark, data_dir, "chat_messages"), ["msg_id", "sent_at", "text"])
    normed = msgs.withColumn("query_norm", text.normalise(text.fold_case(F.col("text")), rules))
    return (
        normed.groupBy(utc_day("sent_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.approx_count_distinct("query_norm", rsd).cast("double").alias("estimate"),
            F.count("query_norm").alias("n_queries"),
        )
        .filter(F.col("n_queries") > 0)
        .drop("n_queries")
    )


def _corpus_terms(index) -> DataFrame:
    """Distinct (qa_id, term) pairs of the indexed questions' word tokens."""
    return index.rows.select(index.id_col, F.explode(F.array_distinct("words")).alias("term"))


def _term_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``bucket`` of ``term`` with the same hashing as the index."""
    hashed = features.hashed_counts(df.withColumn("__t", F.array("term")), "__t", n_buckets, "__h")
    return hashed.withColumn("bucket", F.col("__h.indices")[0]).drop("__t", "__h")


def uncovered_terms(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The message words most often typed that no corpus question contains."""
    index = corpus_index(spark, data_dir)
    corpus_terms = _corpus_terms(index).select("term").distinct()
    msgs = messages(spark, data_dir).filter(F.col("text").isNotNull())
    normed = msgs.withColumn("query_norm", text.normalise(text.fold_case(F.col("text")), index.rules))
    terms = normed.select("msg_id", F.explode(F.array_distinct(text.word_tokens(F.col("query_norm")))).alias("term"))
    counts = (
        terms.filter(F.col("term") != "")
        .join(corpus_terms, "term", "left_anti")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    best = counts.orderBy(F.col("n_messages").desc(), F.col("term").asc()).limit(top)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("term").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n_messages")


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word buckets shared by two or more distinct corpus words."""
    index = corpus_index(spark, data_dir)
    terms = _term_bucket(_corpus_terms(index).select("term").distinct(), index.n_buckets)
    grouped = terms.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("int").alias("n_terms"), F.array_sort(F.collect_list("term")).alias("terms")
    ).filter(F.col("n_terms") >= 2)
    return grouped.join(index.word_idf.select("bucket", F.col("doc_freq").alias("n_rows")), "bucket").select(
        "bucket", "n_terms", "terms", "n_rows"
    )


def idf_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus word's own document frequency beside its bucket's."""
    index = corpus_index(spark, data_dir)
    per_term = _corpus_terms(index).groupBy("term").agg(F.count(F.lit(1)).alias("term_doc_freq"))
    return _term_bucket(per_term, index.n_buckets).join(F.broadcast(index.word_idf), "bucket").select(
        "term", "bucket", "term_doc_freq", F.col("doc_freq").alias("bucket_doc_freq"), "idf"
    )


def unscorable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose query vector is empty or zero: only the fallback answer is possible.

    A vector is zero when every token falls in a bucket used by every corpus row (idf 0).
    Those buckets are few, so they travel as literal arrays and the test is a per-row
    ``forall`` with no join.
    """
    index = corpus_index(spark, data_dir)
    full_w = [int(b) for b in (index.word_idf_values == 0).nonzero()[0]]
    full_c = [int(b) for b in (index.char_idf_values == 0).nonzero()[0]]
    msgs = messages(spark, data_dir).filter(F.col("text").isNotNull())
    normed = msgs.withColumn("query_norm", text.normalise(text.fold_case(F.col("text")), index.rules))
    counted = features.hashed_counts(
        features.hashed_counts(
            normed.withColumn("words", text.word_tokens(F.col("query_norm"))).withColumn(
                "chars", text.char_tokens(F.col("query_norm"))
            ),
            "words",
            index.n_buckets,
            "wc",
        ),
        "chars",
        index.n_buckets,
        "cc",
    )

    def all_in(col: str, buckets: list[int]) -> F.Column:
        lits = F.array(*[F.lit(b) for b in buckets]) if buckets else F.array().cast("array<int>")
        return F.forall(F.col(f"{col}.indices"), lambda i: F.array_contains(lits, i))

    return counted.filter(all_in("wc", full_w) & all_in("cc", full_c)).select(
        "msg_id",
        "text",
        "query_norm",
        F.size("words").cast("int").alias("n_word_tokens"),
        F.size("chars").cast("int").alias("n_char_tokens"),
    )



# Plain-SQL statement (DuckDB) of validate_suffix_rules, for tests.
SUFFIX_RULE_ISSUES_SQL = """
SELECT rule_id, 'bad_stage' AS issue FROM suffix_rules WHERE stage IS NULL OR stage NOT IN ('particle', 'ending')
UNION ALL SELECT rule_id, 'empty_suffix' FROM suffix_rules WHERE suffix IS NULL OR suffix = ''
UNION ALL SELECT r.rule_id, 'duplicate_suffix' FROM suffix_rules r
  WHERE r.active AND (SELECT count(*) FROM suffix_rules o WHERE o.active AND o.stage = r.stage AND o.suffix = r.suffix) >= 2
UNION ALL SELECT rule_id, 'null_replacement' FROM suffix_rules WHERE replacement IS NULL
UNION ALL SELECT rule_id, 'inactive' FROM suffix_rules WHERE NOT active
"""
