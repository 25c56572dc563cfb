"""The corpus while editors work on it: merged edits, refreshed and daily indexes, and what
the edits do to answers.

The corpus at a moment is the stored one with each entry's last edit before that moment.
Jobs over many days answer each day's messages with the index of the corpus as that day began;
``operators/dated_index.py`` makes all these indexes at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faqlens.operators import sessions
from faqlens.operators.dated_index import DatedIndex, build_dated_index, dated_matches
from faqlens.operators.index import build_index
from faqlens.plans.retrieval import messages, rules_of
from faqlens.sources import index_store
from faqlens.sources.storage import materialize, new_work_dir, write_table
from faqlens.sources.tables import distinct_messages, read_table, utc_day

ENTRY = ["question", "response", "category"]


def edited_corpus(corpus: DataFrame, edits: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """``qa_id, question, response, category, updated_at`` after all edits, or those before a moment.

    The last edit of an entry counts as a whole; a deletion removes the entry, an edit of an
    unknown id adds one. ``updated_at`` is null for entries that nobody edited.
    """
    if before is not None:
        edits = edits.filter(F.col("edited_at") < F.lit(before).cast("timestamp_ntz"))
    last = edits.groupBy("qa_id").agg(F.max(F.struct("edited_at", "edit_id", "deleted", *ENTRY)).alias("edit"))
    both = corpus.select("qa_id", F.struct(*ENTRY).alias("stored")).distinct().join(last, "qa_id", "full")
    now = [F.when(F.col("edit").isNull(), F.col(f"stored.{c}")).otherwise(F.col(f"edit.{c}")).alias(c) for c in ENTRY]
    return both.filter("edit is null or not coalesce(edit.deleted, false)").select("qa_id", *now, F.col("edit.edited_at").alias("updated_at"))


def merge_corpus_edits(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the corpus as it stands after all edits; replaces an earlier run's table."""
    path = output or new_work_dir(spark, "merged_corpus")
    edited_corpus(read_table(spark, data_dir, "qa_pairs"), read_table(spark, data_dir, "qa_edits")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_saved_index(spark: SparkSession, index_path: str, data_dir: str) -> DataFrame:
    """Bring a saved index to the corpus after all edits; returns its postings as read back.

    Every weight depends on the number of entries, so the index is fitted anew with the saved
    settings. Readers see the old index until the new one is complete.
    """
    old = index_store.load_index(spark, index_path)
    corpus = edited_corpus(read_table(spark, data_dir, "qa_pairs"), read_table(spark, data_dir, "qa_edits"))
    new = build_index(corpus, old.rules, n_buckets=old.n_buckets, fold_corpus_case=old.fold_corpus_case)
    index_store.save_index(new, index_path)
    return index_store.saved_postings(spark, index_path)


def entry_versions(corpus: DataFrame, edits: DataFrame) -> DataFrame:
    """Every wording of every entry: ``qa_id, question, response`` with the days whose index holds it.

    It is in the indexes from day ``since`` until before day ``until``; null means no limit. An
    edit counts from the next day on, and of an entry's edits on one day only the last.
    """
    last = edits.filter("edited_at is not null").groupBy("qa_id", F.date_add(utc_day("edited_at"), 1).alias("since")).agg(F.max(F.struct("edited_at", "edit_id", "deleted", *ENTRY)).alias("edit"))
    edited = last.withColumn("until", F.lead("since").over(Window.partitionBy("qa_id").orderBy("since")))
    untouched = last.groupBy("qa_id").agg(F.min("since").alias("until"))
    stored = corpus.select("qa_id", *ENTRY).distinct().join(untouched, "qa_id", "left")
    columns = ["qa_id", "question", "response", "since", "until"]
    kept = edited.filter("not coalesce(edit.deleted, false)").select("qa_id", "edit.question", "edit.response", "since", "until")
    return stored.withColumn("since", F.lit(None).cast("date")).select(*columns).union(kept)


def daily_index(spark: SparkSession, data_dir: str) -> DatedIndex:
    """The indexes of the corpus as each day begins."""
    versions = entry_versions(read_table(spark, data_dir, "qa_pairs"), read_table(spark, data_dir, "qa_edits"))
    return build_dated_index(versions, rules_of(spark, data_dir))


def faq_bot_daily_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The batch bot with an index per day; writes the answers table, replacing an earlier run's.

    All answers are computed before the earlier table is touched, so a run that fails on the way
    leaves it as it was. Without messages the new table is empty.
    """
    path = output or new_work_dir(spark, "daily_answers")
    index = daily_index(spark, data_dir)
    msgs = distinct_messages(read_table(spark, data_dir, "chat_messages"), ["msg_id", "session_id", "seq", "text", "sent_at"])
    dated = sessions.until_exit(msgs).select("msg_id", "text", utc_day("sent_at").alias("index_date")).filter("index_date is not null")
    kept = materialize(dated.withColumn("period", index.period(F.col("index_date"))))
    entries = index.rows.select("qa_id", "first", "stop", F.col("question_norm").alias("matched_question"), "response")
    in_force = (F.col("m.qa_id") == F.col("e.qa_id")) & (F.col("first") <= F.col("period")) & (F.col("stop") > F.col("period"))
    answers = kept.join(dated_matches(index, kept), ["text", "period"], "left").alias("m").join(entries.alias("e"), in_force, "left")
    answers = answers.select("msg_id", "index_date", "query_norm", "m.qa_id", "matched_question", "response", "similarity")
    write_table(answers, "daily_answers_made").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def answer_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many messages match another entry than under the index of the day before."""
    index = daily_index(spark, data_dir)
    dated = messages(spark, data_dir, ("msg_id", "text", "sent_at")).filter("text is not null").select("text", utc_day("sent_at").alias("day")).filter("day is not null")
    periods = {"new": index.period(F.col("day")), "old": index.period(F.date_sub("day", 1))}
    counted = materialize(dated.groupBy("day", "text").count().withColumns(periods))
    affected = counted.filter("new <> old")
    found = write_table(dated_matches(index, affected.select("text", F.explode(F.array("new", "old")).alias("period"))).select("text", "period", "qa_id"), "dated_matches")
    new, old = (found.select("text", F.col("period").alias(when), F.col("qa_id").alias(f"{when}_id")) for when in periods)
    changed = affected.join(new, ["text", "new"]).join(old, ["text", "old"]).filter("not (new_id <=> old_id)").groupBy("day").agg(F.sum("count").alias("n_changed"))
    totals = counted.groupBy("day").agg(F.sum("count").alias("n_messages"))
    n_changed = F.coalesce("n_changed", F.lit(0))
    return totals.join(changed, "day", "left").select("day", "n_messages", n_changed.alias("n_changed"), (n_changed / F.col("n_messages")).alias("share_changed"))


# Plain-SQL statement (DuckDB) of merge_corpus_edits, for tests.
EDITED_CORPUS_SQL = """
WITH last AS (
  SELECT * FROM qa_edits QUALIFY row_number() OVER (PARTITION BY qa_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT qa_id, question, response, category, edited_at AS updated_at FROM last WHERE NOT deleted
UNION ALL
SELECT qa_id, question, response, category, NULL FROM qa_pairs WHERE qa_id NOT IN (SELECT qa_id FROM last)
"""
