"""Reports on the streaming bot's write log, and on messages that the corpus can't answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.operators import answer as ans
from faqlens.operators import sessions
from faqlens.operators.graph import connected_components
from faqlens.plans.retrieval import corpus_index, messages
from faqlens.sources.storage import materialize
from faqlens.sources.tables import read_table


def _first_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    writes = read_table(spark, data_dir, "answer_writes").filter("msg_id is not null")
    return writes.groupBy("msg_id").agg(F.count("*").alias("n_writes"), F.min("written_at").alias("first_written_at"))


def answer_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten minutes of receipt: messages, those answered, and mean, 95th and longest wait in seconds."""
    msgs = messages(spark, data_dir, ("msg_id", "received_at"))
    wait = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("first_written_at")) / F.lit(1e6)
    rows = msgs.join(_first_writes(spark, data_dir), "msg_id", "left").withColumn("wait", wait)
    return rows.groupBy(F.window("received_at", "10 minutes")["start"].alias("window_start")).agg(
        F.count("*").alias("n_messages"),
        F.count("wait").alias("n_answered"),
        F.avg("wait").alias("avg_wait_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY wait)").alias("p95_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
    )


def reconcile_answer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers never written, written more than once, or written without being due."""
    due = sessions.until_exit(messages(spark, data_dir, ("msg_id", "session_id", "seq", "text"))).select("msg_id", F.lit(True).alias("due"))
    both = due.join(_first_writes(spark, data_dir), "msg_id", "full")
    issues = F.array_compact(
        F.array(
            F.when(F.col("n_writes").isNull(), "missing"),
            F.when(F.col("n_writes") > 1, "repeated"),
            F.when(F.col("due").isNull(), "not_due"),
        )
    )
    return both.select("msg_id", F.explode(issues).alias("issue"), F.coalesce("n_writes", F.lit(0)).alias("n_writes"), "first_written_at")


def corpus_gap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that match nothing, grouped by shared words: topics that the corpus lacks.

    Bot messages are cut at their session's exit; guest messages all count. Words are linked
    text by text, each to the text's first, so a word on many messages links nothing twice.
    """
    index = corpus_index(spark, data_dir)
    asked = sessions.until_exit(messages(spark, data_dir, ("msg_id", "session_id", "seq", "text"))).select("text")
    texts = asked.unionByName(read_table(spark, data_dir, "guest_messages").select("text")).groupBy("text").count()
    missed = ans.match_texts(index, texts).filter(F.round("similarity", 9) == 0)
    words = F.array_sort(F.array_distinct(F.filter(text.word_tokens(F.col("query_norm")), lambda word: word != "")))
    topics = materialize(missed.select("text", words.alias("words")).filter(F.size("words") > 0).join(texts, "text").groupBy("words").agg(F.sum("count").alias("n")))
    linked = topics.select(F.col("words")[0].alias("a"), F.explode("words").alias("b"))
    groups = connected_components(linked, "a", "b").select(F.col("node").alias("word"), "component")
    of_topic = topics.withColumn("word", F.col("words")[0]).join(groups, "word", "left").withColumn("first_term", F.coalesce("component", "word"))
    counts = of_topic.groupBy("first_term").agg(F.sum("n").alias("n_messages"))
    terms = of_topic.select("first_term", F.explode("words").alias("word")).groupBy("first_term").agg(F.array_sort(F.collect_set("word")).alias("terms"))
    return terms.join(counts, "first_term").select("first_term", "terms", "n_messages")


# Plain-SQL statements (DuckDB) of the jobs above, for tests.

ANSWER_WAITS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, received_at FROM chat_messages),
w AS (SELECT msg_id, min(written_at) AS written_at FROM answer_writes GROUP BY msg_id),
a AS (SELECT received_at, (epoch_us(written_at) - epoch_us(received_at)) / 1e6 AS wait FROM m LEFT JOIN w USING (msg_id))
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, count(*) AS n_messages, count(wait) AS n_answered,
       avg(wait) AS avg_wait_seconds, quantile_disc(wait, 0.95) AS p95_wait_seconds, max(wait) AS max_wait_seconds
FROM a GROUP BY 1
"""

ANSWER_LOG_ISSUES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, session_id, seq, text FROM chat_messages),
e AS (SELECT session_id, min(seq) AS exit_seq FROM m WHERE lower(text) = '종료' GROUP BY session_id),
due AS (SELECT msg_id FROM m LEFT JOIN e USING (session_id) WHERE exit_seq IS NULL OR seq < exit_seq),
w AS (SELECT msg_id, count(*) AS n_writes, min(written_at) AS first_written_at FROM answer_writes WHERE msg_id IS NOT NULL GROUP BY msg_id)
SELECT msg_id, 'missing' AS issue, 0 AS n_writes, NULL AS first_written_at FROM due WHERE msg_id NOT IN (SELECT msg_id FROM w)
UNION ALL SELECT msg_id, 'repeated', n_writes, first_written_at FROM w WHERE n_writes > 1
UNION ALL SELECT msg_id, 'not_due', n_writes, first_written_at FROM w WHERE msg_id NOT IN (SELECT msg_id FROM due)
"""
