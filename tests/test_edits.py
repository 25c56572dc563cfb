"""Corpus edits, daily indexes and the answer log, against plain SQL and a small made-up month."""

import datetime as dt

import duckdb
import pytest

from faqlens.operators.answer import match_texts
from faqlens.operators.dated_index import dated_matches
from faqlens.operators.index import build_index
from faqlens.plans import answer_log, bot, edits, retrieval
from faqlens.sources import index_store
from faqlens.sources.tables import SCHEMAS, read_table

DAY = dt.datetime(2026, 3, 1, 12)


def canon(rows):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


CASES = [
    (edits.merge_corpus_edits, edits.EDITED_CORPUS_SQL),
    (answer_log.answer_latency_windows, answer_log.ANSWER_WAITS_SQL),
    (answer_log.reconcile_answer_log, answer_log.ANSWER_LOG_ISSUES_SQL),
]


@pytest.fixture()
def month(spark, scratch):
    """Made-up tables: three days of messages, and edits on the first and second day."""
    at = lambda day, hour=12: DAY.replace(day=day, hour=hour)
    tables = {
        "suffix_rules": [],
        "qa_pairs": [(1, "ab", "r1", "x", DAY), (2, "cd", "r2", "x", DAY), (3, "zz", "r3", None, DAY)],
        "qa_edits": [(1, 1, at(1), False, "yy", "new1", "x"), (2, 4, at(1), False, "ab", "r4", "x"), (3, 2, at(2), True, None, None, None), (4, 2, at(2, 1), False, "q", "q", "q")],
        "chat_messages": [(10 * d + i, 100 * d + i, 1, 1, at(d), at(d), "app", None, text) for d in (1, 2, 3) for i, text in enumerate(["ab", "cd", None, "종료", "kk jj"])],
        "guest_messages": [(1, DAY, "jj ww"), (2, DAY, "qq"), (3, DAY, "qq"), (4, DAY, None), (5, DAY, "AB"), (6, DAY, " ")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_each_day_has_its_own_index(spark, month):
    got = {r.msg_id: r for r in edits.faq_bot_daily_index(spark, month).collect()}
    assert {i for i in got} == {10 * d + i for d in (1, 2, 3) for i in (0, 1, 2, 4)}
    assert [(got[10 * d].qa_id, got[10 * d].response) for d in (1, 2, 3)] == [(1, "r1"), (4, "r4"), (4, "r4")]
    assert [got[10 * d + 1].response for d in (1, 2)] == ["r2", "r2"] and got[31].response != "r2"
    assert got[12].qa_id is None and got[12].index_date == dt.date(2026, 3, 1)
    first = {r.msg_id: (r.qa_id, r.similarity) for r in bot.bot_answers(spark, month).collect()}
    assert all((got[i].qa_id, got[i].similarity) == first[i] for i in (10, 11, 12, 14))


def test_every_period_equals_an_index_of_its_own(spark, odd):
    corpus, changes = (read_table(spark, odd, t) for t in ("qa_pairs", "qa_edits"))
    rules = retrieval.rules_of(spark, odd)
    index = edits.daily_index(spark, odd)
    texts = retrieval.messages(spark, odd).select("text").distinct().limit(300).collect()
    for period in (0, len(index.changes) // 2, len(index.changes)):
        day = index.changes[period - 1] if period else index.changes[0] - dt.timedelta(days=1)
        own = build_index(edits.edited_corpus(corpus, changes, dt.datetime.combine(day, dt.time())), rules)
        assert index.at(period).n_docs == own.n_docs
        assert canon(index.at(period).word_idf.collect()) == canon(own.word_idf.collect())
        asked = spark.createDataFrame([(r.text, period) for r in texts], "text string, period int")
        want = canon(match_texts(own, asked).select("text", "qa_id", "similarity").collect())
        for limit in (10**9, 0) if period == 0 else (10**9,):
            assert canon(dated_matches(index, asked, limit).select("text", "qa_id", "similarity").collect()) == want


def test_days_without_messages_or_entries(spark, month):
    log = spark.read.parquet(f"{month}/chat_messages.parquet")
    empty, bare = f"{month}/empty", f"{month}/bare"
    for folder, messages, pairs in ((empty, 0, 3), (bare, 99, 0)):
        for name in ("suffix_rules", "qa_edits"):
            read_table(spark, month, name).write.parquet(f"{folder}/{name}.parquet")
        log.limit(messages).write.parquet(f"{folder}/chat_messages.parquet")
        read_table(spark, month, "qa_pairs").limit(pairs).write.parquet(f"{folder}/qa_pairs.parquet")
    assert edits.faq_bot_daily_index(spark, empty).count() == 0
    got = {r.msg_id: r for r in edits.faq_bot_daily_index(spark, bare).collect()}
    assert got[10].qa_id is None and got[10].query_norm == "ab" and got[20].response == "r4"


def test_drift_follows_the_day_after_an_edit(spark, month):
    got = {r.day.day: (r.n_messages, r.n_changed) for r in edits.answer_drift_daily(spark, month).collect()}
    assert got[1] == (4, 0) and got[2][0] == 4 and got[2][1] >= 1 and got[3][1] >= 1


def test_refreshed_index_equals_a_fresh_one(spark, month):
    path = f"{month}/index"
    index_store.save_index(retrieval.corpus_index(spark, month), path)
    want = build_index(spark.createDataFrame([(1, "yy", "new1"), (4, "ab", "r4"), (3, "zz", "r3")], "qa_id long, question string, response string"), retrieval.rules_of(spark, month))
    for _ in range(2):
        got = edits.refresh_saved_index(spark, path, month)
        assert canon(got.collect()) == canon(want.postings().select(got.columns).collect())
    assert index_store.load_index(spark, path).n_docs == 3


def test_gap_clusters_share_words(spark, month):
    got = sorted((r.first_term, r.terms, r.n_messages) for r in answer_log.corpus_gap_clusters(spark, month).collect())
    assert got == [("jj", ["jj", "kk", "ww"], 4), ("qq", ["qq"], 2)]
