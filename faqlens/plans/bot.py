"""The bot end to end, and the reports built on its answers.

``bot_answers`` is the batch bot: redelivered copies removed, each session cut at its
exit word, every remaining message answered against an index built once. The reports
join its rows back to the message log by ``msg_id`` and aggregate; every aggregate is
a grouped one with map-side partial results, so hot keys (the kiosk account, a popular
answer) are combined before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faqlens.operators import answer as ans
from faqlens.operators import sessions
from faqlens.operators.index import FaqIndex
from faqlens.plans.retrieval import corpus_index
from faqlens.sources.storage import new_work_dir
from faqlens.sources.tables import distinct_messages, read_table, utc_day

ANSWER_COLUMNS = ["msg_id", "session_id", "seq", "query_norm", "qa_id", "matched_question", "response", "similarity"]


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def answer_cut_messages(index: FaqIndex, msgs: DataFrame) -> DataFrame:
    """Dedupe by msg_id, cut sessions at the exit word, answer the rest."""
    kept = sessions.until_exit(distinct_messages(msgs, ["msg_id", "session_id", "seq", "text"]))
    return ans.answer_messages(index, kept, carry=("session_id", "seq")).select(*ANSWER_COLUMNS)


def bot_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch bot's answers, one row per remaining message."""
    return answer_cut_messages(corpus_index(spark, data_dir), message_log(spark, data_dir))


def write_answers(answers: DataFrame, path: str) -> DataFrame:
    """Replace the answers table at ``path`` as a whole and read it back."""
    answers.write.mode("overwrite").parquet(path)
    return answers.sparkSession.read.parquet(path)


def faq_bot_batch_answers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the batch bot and write its answers table; returns the table as written."""
    path = output or new_work_dir(spark, "faq_bot_batch_answers")
    return write_answers(bot_answers(spark, data_dir), path)


# ------------------------------------------------------------------ message-log reports


def _msgs(spark, data_dir, cols) -> DataFrame:
    return distinct_messages(message_log(spark, data_dir), cols)


def until_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _msgs(spark, data_dir, ["msg_id", "session_id", "seq", "text"])
    return sessions.until_exit(msgs).select("msg_id", "session_id", "seq", "text")


def post_exit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _msgs(spark, data_dir, ["msg_id", "session_id", "seq", "text", "sent_at"])
    return (
        sessions.after_exit(msgs)
        .groupBy(utc_day("sent_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.countDistinct("session_id").alias("n_sessions"))
    )


def exit_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _msgs(spark, data_dir, ["msg_id", "session_id", "seq", "text"])
    exited = sessions.session_exits(msgs).select("session_id", F.lit(True).alias("session_exited"))
    near = msgs.filter(sessions.near_exit(F.col("text")))
    return near.join(exited, "session_id", "left").select(
        "msg_id", "session_id", "seq", "text", F.coalesce("session_exited", F.lit(False)).alias("session_exited")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _msgs(spark, data_dir, ["msg_id", "sent_at", "received_at"])
    lag = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) / F.lit(1e6)
    return (
        msgs.withColumn("lag", lag)
        .groupBy(utc_day("sent_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("lag") > 60, 1)).alias("n_late"),
            F.count(F.when(F.col("lag") > 86400, 1)).alias("n_very_late"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _msgs(spark, data_dir, ["msg_id", "session_id", "seq", "text", "sent_at"])
    return (
        msgs.groupBy("session_id", "seq", "text")
        .agg(
            F.min(F.struct("sent_at", "msg_id")).alias("first"),
            F.count(F.lit(1)).cast("int").alias("n_copies"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter(F.col("n_copies") >= 2)
        .select(
            "session_id",
            "seq",
            "text",
            F.col("first.msg_id").alias("first_msg_id"),
            "n_copies",
            "first_sent_at",
            "last_sent_at",
        )
    )


# ------------------------------------------------------------------ answer reports


def _answers_with(spark, data_dir, cols) -> DataFrame:
    """Messages that the bot answers, with ``qa_id``, ``similarity`` and the given columns."""
    needed = dict.fromkeys(["msg_id", "session_id", "seq", "text", *cols])
    kept = sessions.until_exit(_msgs(spark, data_dir, list(needed)))
    return ans.message_matches(corpus_index(spark, data_dir), kept, carry=tuple(cols)).select("msg_id", *cols, "qa_id", "similarity")


def popular_matches(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    rows = _answers_with(spark, data_dir, ["user_id"]).filter(F.col("similarity") > 0)
    per_entry = rows.groupBy("qa_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("similarity").alias("avg_similarity"),
    )
    # a top-k report: ordered limit runs as per-partition top-k plus a small merge
    best = per_entry.orderBy(F.col("n_messages").desc(), F.col("qa_id").asc()).limit(top)
    questions = read_table(spark, data_dir, "qa_pairs").select("qa_id", "question")
    ranked = best.join(questions, "qa_id", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("qa_id").asc())).cast("int"),
    )
    return ranked.select("rank", "qa_id", "question", "n_messages", "n_users", "avg_similarity")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _answers_with(spark, data_dir, ["channel"]).filter(F.col("similarity").isNotNull())
    b = F.floor(F.round("similarity", 9) * 10).cast("int")
    return (
        rows.withColumn("bin", F.least(b, F.lit(9)))
        .groupBy("channel", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def best_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _answers_with(spark, data_dir, ["channel"]).filter(F.col("similarity").isNotNull())
    q = F.percentile_approx("similarity", [0.5, 0.9, 0.99], 10_000)
    return rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def trimmed_label(col: F.Column) -> F.Column:
    """Editor label with surrounding U+0020 removed; null or empty becomes null."""
    t = F.trim(col)
    return F.when(F.length(t) > 0, t)


def matches_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _answers_with(spark, data_dir, ["sent_at"]).filter(F.col("similarity") > 0)
    labels = read_table(spark, data_dir, "qa_pairs").select("qa_id", trimmed_label(F.col("category")).alias("category"))
    return (
        rows.join(labels, "qa_id", "left")
        .groupBy(utc_day("sent_at").alias("day"), "category")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.avg("similarity").alias("avg_similarity"))
    )


def _message_answers(spark, data_dir, cols) -> DataFrame:
    """All messages with the given columns and ``is_exit``; answer fields are null where the
    bot gives no answer, that is from a session's exit on."""
    needed = dict.fromkeys(["msg_id", "session_id", "seq", "text", *cols])
    marked = sessions.with_exit_seq(_msgs(spark, data_dir, list(needed)))
    asked = F.when(F.col("exit_seq").isNull() | (F.col("seq") < F.col("exit_seq")), F.col("text"))
    msgs = marked.select("msg_id", *cols, sessions.exit_flag(F.col("text"), sessions.EXIT_WORD).alias("is_exit"), asked.alias("asked"))
    return ans.message_matches(corpus_index(spark, data_dir), msgs, text_col="asked", carry=(*cols, "is_exit"), how="left")


def answers_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _message_answers(spark, data_dir, ["user_id", "session_id"])
    answered = F.col("qa_id").isNotNull()
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("session_id").alias("n_sessions"),
        F.count("qa_id").alias("n_answered"),
        F.countDistinct("qa_id").alias("n_distinct_matches"),
        F.avg(F.when(answered, F.col("similarity"))).alias("avg_similarity"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _message_answers(spark, data_dir, ["session_id", "seq", "sent_at"])
    return rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.min(F.when(F.col("is_exit"), F.col("seq"))).alias("exit_seq"),
        F.count("qa_id").alias("n_answered"),
        F.avg(F.when(F.col("qa_id").isNotNull(), F.col("similarity"))).alias("avg_similarity"),
    )


def answers_by_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _message_answers(spark, data_dir, ["channel", "sent_at"])
    answered = F.col("qa_id").isNotNull()
    return rows.groupBy(utc_day("sent_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("qa_id").alias("n_answered"),
        F.count(F.when(answered & (F.col("similarity") == 0), 1)).alias("n_no_overlap"),
        F.avg(F.when(answered, F.col("similarity"))).alias("avg_similarity"),
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Plain-SQL statements of what some of the jobs above return, over the tables registered
# as views under their own names. Tests compare the Spark jobs with them.

MESSAGES_BEFORE_EXIT_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, session_id, seq, text FROM chat_messages),
e AS (SELECT session_id, min(seq) AS exit_seq FROM m WHERE lower(text) = '종료' GROUP BY session_id)
SELECT m.msg_id, m.session_id, m.seq, m.text
FROM m LEFT JOIN e USING (session_id)
WHERE e.exit_seq IS NULL OR m.seq < e.exit_seq
"""

MESSAGES_AFTER_EXIT_PER_DAY_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, session_id, seq, text, sent_at FROM chat_messages),
e AS (SELECT session_id, min(seq) AS exit_seq FROM m WHERE lower(text) = '종료' GROUP BY session_id)
SELECT CAST(m.sent_at AS DATE) AS day, count(*) AS n_messages, count(DISTINCT m.session_id) AS n_sessions
FROM m JOIN e USING (session_id)
WHERE m.seq > e.exit_seq OR (m.seq = e.exit_seq AND NOT coalesce(lower(m.text) = '종료', false))
GROUP BY 1
"""

NEAR_MISS_EXITS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, session_id, seq, text FROM chat_messages),
e AS (SELECT DISTINCT session_id FROM m WHERE lower(text) = '종료'),
t AS (
  SELECT *, regexp_replace(
      regexp_replace(lower(text),
        '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g'),
      '[.!?]+$', '') AS bare
  FROM m
)
SELECT t.msg_id, t.session_id, t.seq, t.text, e.session_id IS NOT NULL AS session_exited
FROM t LEFT JOIN e USING (session_id)
WHERE lower(t.text) <> '종료' AND t.bare = '종료'
"""

LATENESS_PER_DAY_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, sent_at, received_at FROM chat_messages),
l AS (SELECT sent_at, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag FROM m)
SELECT CAST(sent_at AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE lag > 60) AS n_late,
       count(*) FILTER (WHERE lag > 86400) AS n_very_late,
       max(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""

CLIENT_RETRIES_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, session_id, seq, text, sent_at FROM chat_messages)
SELECT session_id, seq, text,
       first(msg_id ORDER BY sent_at, msg_id) AS first_msg_id,
       CAST(count(*) AS INTEGER) AS n_copies,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM m GROUP BY session_id, seq, text HAVING count(*) >= 2
"""
