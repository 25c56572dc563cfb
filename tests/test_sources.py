"""CSV exports and saved indexes."""

import os

import pytest
from pyspark.sql import functions as F

from faqlens.functions.rules import RuleSet
from faqlens.operators import answer as ans
from faqlens.operators.index import build_index
from faqlens.sources import index_store

F1 = [
    ("reset password,Open settings", "reset password", "Open settings", False),
    ("late parcel,Wait a day, then call us", "late parcel", "Wait a day", True),
    ("when closed, what now,Leave a message", "when closed", " what now", True),
    ('"refund, partial","Yes, within 30 days"', "refund, partial", "Yes, within 30 days", False),
    ("no answer", "no answer", None, True),
    (",orphan reply", None, "orphan reply", False),
]


def write_export(folder, name, lines, trailing_newline=True):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + ("\n" if trailing_newline else ""))


def test_saved_index_answers_the_same(spark, scratch, sf001):
    from faqlens.plans import retrieval

    index = retrieval.corpus_index(spark, sf001)
    path = os.path.join(scratch, "index")
    index_store.save_index(index, path)
    loaded = index_store.load_index(spark, path)
    assert (loaded.n_docs, loaded.n_buckets, loaded.rules) == (index.n_docs, index.n_buckets, index.rules)
    msgs = retrieval.messages(spark, sf001)
    a = {r.msg_id: (r.qa_id, r.similarity, r.response) for r in ans.answer_messages(index, msgs).collect()}
    b = {r.msg_id: (r.qa_id, r.similarity, r.response) for r in ans.answer_messages(loaded, msgs).collect()}
    assert a == b
    # saving again replaces the index as a whole
    index_store.save_index(index, path)
    assert index_store.saved_postings(spark, path).count() == index.postings().count()


def test_load_refuses_without_settings(spark, scratch):
    with pytest.raises(ValueError):
        index_store.load_index(spark, os.path.join(scratch, "nothing-here"))


def test_fold_flag_travels_with_index(spark, scratch):
    corpus = spark.createDataFrame([(1, "AB", "r1"), (2, "c", "r2")], "qa_id long, question string, response string")
    index = build_index(corpus, RuleSet.empty(), fold_corpus_case=True, n_buckets=64)
    path = os.path.join(scratch, "idx")
    index_store.save_index(index, path)
    loaded = index_store.load_index(spark, path)
    assert loaded.fold_corpus_case and loaded.n_buckets == 64
    msgs = spark.createDataFrame([(0, "ab")], "msg_id long, text string")
    assert ans.answer_messages(loaded, msgs).select(F.round("similarity", 9)).first()[0] == 1.0


def test_a_second_save_replaces_the_first_at_once(spark, scratch):
    corpora = [[(1, "ab", "r")], [(1, "ab", "r"), (2, "cd", "s")]]
    for n, rows in enumerate(corpora, 1):
        index = build_index(spark.createDataFrame(rows, "qa_id long, question string, response string"), RuleSet.empty())
        index_store.save_index(index, f"{scratch}/index")
        old = index_store.load_index(spark, f"{scratch}/index")
        assert old.n_docs == n == old.rows.count()
