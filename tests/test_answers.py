"""Index, scoring and answering on small invented corpora and against MLlib."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.functions.rules import RuleSet
from faqlens.operators import answer as ans
from faqlens.operators import scoring
from faqlens.operators.index import build_index, query_features
from faqlens.operators.scoring import ScoreSpec
from faqlens.plans import retrieval

NO_RULES = RuleSet.empty()
F5_CORPUS = [(1, "ab c", "r1"), (2, "ab ab", "r2"), (3, "b", "r3")]


def corpus(spark, rows):
    return spark.createDataFrame(rows, "qa_id long, question string, response string")


def ask(spark, index, texts, spec=ScoreSpec()):
    msgs = spark.createDataFrame(list(enumerate(texts)), "msg_id long, text string")
    return {r.msg_id: r for r in ans.answer_messages(index, msgs, spec).collect()}


def test_f5_scores(spark):
    index = build_index(corpus(spark, F5_CORPUS), NO_RULES)
    assert index.n_docs == 3
    idf = {r.bucket: r.idf for r in index.word_idf.collect()}
    assert len(idf) == 1000
    got = ask(spark, index, ["ab c", "ab", "ab z", "ca", "z"])
    expect = [(1, 1.0), (2, 1.0), (2, 0.203190), (1, 0.336633), (1, 0.0)]
    for i, (qa, sim) in enumerate(expect):
        assert got[i].qa_id == qa
        assert got[i].similarity == pytest.approx(sim, abs=1e-6)
    assert got[0].response == "r1" and got[2].response == "r2"
    norms = {
        r.qa_id: r.norm
        for r in index.postings().groupBy("qa_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")).collect()
    }
    assert norms[1] == pytest.approx(1.061333, abs=1e-6)
    assert norms[2] == pytest.approx(0.813688, abs=1e-6)
    assert norms[3] == pytest.approx(0.693147, abs=1e-6)


def test_f5_all_scores(spark):
    index = build_index(corpus(spark, F5_CORPUS), NO_RULES)
    msgs = spark.createDataFrame([(0, "ab z"), (1, "ca")], "msg_id long, text string")
    pairs = ans.message_matches(index, msgs, ScoreSpec(mode="positive")).collect()
    got = {(r.msg_id, r.qa_id): r.similarity for r in pairs}
    assert got[(0, 1)] == pytest.approx(0.077889, abs=1e-6)
    assert got[(0, 2)] == pytest.approx(0.203190, abs=1e-6)
    assert got[(1, 2)] == pytest.approx(0.129042, abs=1e-6)
    assert (0, 3) not in got and (1, 3) not in got  # zero pairs are absent


def test_f6_degenerate(spark):
    dup = build_index(corpus(spark, [(1, "ab c", "r1"), (2, "ab c", "r2"), (3, "b", "r3")]), NO_RULES)
    assert dup.rows.count() == 3
    assert ask(spark, dup, ["ab c"])[0].qa_id == 1
    single = build_index(corpus(spark, [(7, "hello", "r")]), NO_RULES)
    row = ask(spark, single, ["hello"])[0]
    assert row.qa_id == 7 and row.similarity == 0.0
    caps = corpus(spark, [(1, "AB", "r1"), (2, "c", "r2")])
    assert ask(spark, build_index(caps, NO_RULES, fold_corpus_case=True), ["AB"])[0].similarity == pytest.approx(1.0)
    assert ask(spark, build_index(caps, NO_RULES), ["AB"])[0].similarity < 1.0
    with_null = build_index(corpus(spark, [(1, None, "r1"), (2, "a", "r2"), (3, "b", "r3")]), NO_RULES)
    assert with_null.n_docs == 2
    got = ask(spark, with_null, [None, "a"])
    assert got[0].qa_id is None and got[0].query_norm is None and got[0].similarity is None
    assert got[1].qa_id == 2
    with pytest.raises(ValueError):
        build_index(corpus(spark, [(1, None, "r")]), NO_RULES)
    empty = spark.createDataFrame([], "msg_id long, text string")
    out = ans.answer_messages(build_index(corpus(spark, F5_CORPUS), NO_RULES), empty)
    assert out.count() == 0
    assert out.columns == ["msg_id", "query_norm", "qa_id", "matched_question", "response", "similarity"]


def test_top_k_and_ties(spark):
    rows = [(5, "x y", "a"), (3, "x y", "b"), (9, "x", "c"), (1, "q", "d")]
    index = build_index(corpus(spark, rows), NO_RULES)
    msgs = spark.createDataFrame([(0, "x y"), (1, "zzz")], "msg_id long, text string")
    got = ans.message_matches(index, msgs, ScoreSpec(k=3)).orderBy("msg_id", "rank").collect()
    assert [(r.msg_id, r.rank, r.qa_id) for r in got if r.msg_id == 0][:2] == [(0, 1, 3), (0, 2, 5)]
    # nothing shared: the lowest ids at 0.0
    assert [(r.rank, r.qa_id, r.similarity) for r in got if r.msg_id == 1] == [(1, 1, 0.0), (2, 3, 0.0), (3, 5, 0.0)]


def test_word_candidates(spark):
    index = build_index(corpus(spark, [(1, "alpha beta", "r1"), (2, "gamma", "r2"), (3, "delta", "r3")]), NO_RULES)
    got = ask(spark, index, ["beta", "zeta"], ScoreSpec(word_candidates=True))
    assert got[0].qa_id == 1
    assert got[1].qa_id is None and got[1].query_norm == "zeta"


def dense_scores(spark, data_dir):
    """(message ids, corpus ids, similarity matrix) from MLlib vectors and a NumPy cosine."""
    rules = retrieval.rules_of(spark, data_dir)
    qa = spark.read.parquet(f"{data_dir}/qa_pairs.parquet").filter("question is not null")
    qa = qa.withColumn("qn", text.normalise(F.col("question"), rules))
    msgs = spark.read.parquet(f"{data_dir}/chat_messages.parquet").dropDuplicates(["msg_id"]).filter("text is not null")
    msgs = msgs.withColumn("qn", text.normalise(F.lower("text"), rules))

    def feats(df):
        return df.withColumn("w", text.word_tokens(F.col("qn"))).withColumn("c", text.char_tokens(F.col("qn")))

    hw = HashingTF(inputCol="w", outputCol="tw", numFeatures=1000)
    hc = HashingTF(inputCol="c", outputCol="tc", numFeatures=1000)
    qa = hc.transform(hw.transform(feats(qa)))
    mw = IDF(inputCol="tw", outputCol="iw").fit(qa)
    mc = IDF(inputCol="tc", outputCol="ic").fit(qa)
    va = VectorAssembler(inputCols=["iw", "ic"], outputCol="v")

    def vecs(df, key):
        rows = va.transform(mc.transform(mw.transform(hc.transform(hw.transform(df))))).select(key, "v").collect()
        return np.array([r[key] for r in rows]), np.stack([r.v.toArray() for r in rows])

    cid, cm = vecs(qa.drop("tw", "tc"), "qa_id")
    order = np.argsort(cid)
    cid, cm = cid[order], cm[order]
    mid, qm = vecs(feats(msgs), "msg_id")
    den = np.linalg.norm(qm, axis=1)[:, None] * np.linalg.norm(cm, axis=1)[None, :]
    sim = np.where(den > 0, (qm @ cm.T) / np.where(den > 0, den, 1.0), 0.0)
    return mid, cid, sim


def brute_force(spark, data_dir):
    """Answers from MLlib vectors and a dense NumPy cosine, ranked the same way."""
    mid, cid, sim = dense_scores(spark, data_dir)
    best = np.array([np.lexsort((cid, -np.round(s, 9)))[0] for s in sim])
    return {int(m): (int(cid[b]), float(sim[i, b])) for i, (m, b) in enumerate(zip(mid, best))}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_answers_match_mllib(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = brute_force(spark, data_dir)
    got = retrieval.answer_questions(spark, data_dir).filter("query_norm is not null").collect()
    assert len(got) == len(want)
    for r in got:
        qa, sim = want[r.msg_id]
        assert r.qa_id == qa
        assert math.isclose(r.similarity, sim, abs_tol=1e-9)


@pytest.mark.parametrize(
    "spec",
    [
        ScoreSpec(k=3),
        ScoreSpec(mode="positive"),
        ScoreSpec(mode="threshold", threshold=0.4),
        ScoreSpec(exclude_self=True),
        ScoreSpec(mode="threshold", threshold=0.4, only_greater=True),
        ScoreSpec(word_candidates=True),
    ],
    ids=str,
)
def test_block_plan_equals_broadcast_plan(spark, sf001, spec):
    index = retrieval.corpus_index(spark, sf001)
    queries = index.rows.select(F.col("qa_id").alias("src"), F.col("qa_id").alias("self_id"), "wc", "cc")
    plans = [{}, {"max_broadcast_postings": 0, "corpus_block_rows": 7, "query_block_rows": 50}, {"max_broadcast_postings": 0}]
    one, few, whole = ({tuple(r[:2]): (round(r.similarity, 12), r.rank) for r in scoring.score(index, queries, ["src"], spec, **p).collect()} for p in plans)
    assert one and one == few == whole


def test_block_groups_of_several_batches_are_scored_whole(spark, sf001):
    """Groups beyond what one Arrow string column holds arrive in several batches."""
    index = retrieval.corpus_index(spark, sf001)
    queries = index.rows.select(F.col("question_norm").alias("src"), "wc", "cc").distinct()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        found = scoring.score(index, queries, ["src"], max_broadcast_postings=0, query_block_rows=10**6)
        assert found.select("src").distinct().count() == queries.count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_dense_and_sparse_products_agree(spark, sf001):
    index = retrieval.corpus_index(spark, sf001)
    tbl = index.rows.select("qa_id", "wc", "cc").toArrow()
    cb = scoring.corpus_block(tbl.column("qa_id").to_numpy(), tbl.column("wc"), tbl.column("cc"), index.word_idf_values, index.char_idf_values)
    n, rows, feat, w = scoring.weigh_counts(tbl.column("wc"), tbl.column("cc"), index.word_idf_values, index.char_idf_values)
    dense = scoring._dots_dense(cb, n, rows, feat, w)
    f_sorted, _, _ = scoring._feature_sorted(cb)
    lo = np.searchsorted(f_sorted, feat, "left")
    cnt = np.searchsorted(f_sorted, feat, "right") - lo
    sparse = scoring._dots_sparse(cb, n, rows, feat, w, lo, cnt)
    assert np.allclose(dense, sparse, atol=1e-12)
    # every non-zero corpus vector is most similar to itself (or an identical copy)
    norms = np.sqrt(np.diag(dense))
    sim = dense / np.outer(norms, norms).clip(min=1e-300)
    nz = norms > 0
    assert np.allclose(np.diag(sim)[nz], 1.0)


def test_answers_do_not_depend_on_other_messages(spark, sf001):
    full = {r.msg_id: (r.qa_id, r.similarity) for r in retrieval.answer_questions(spark, sf001).collect()}
    index = retrieval.corpus_index(spark, sf001)
    some = retrieval.messages(spark, sf001).orderBy("msg_id").limit(50).repartition(3)
    part = {r.msg_id: (r.qa_id, r.similarity) for r in ans.answer_messages(index, some).collect()}
    for k, v in part.items():
        assert full[k][0] == v[0]
        assert (v[1] is None and full[k][1] is None) or math.isclose(v[1], full[k][1], abs_tol=1e-12)


def test_case_does_not_change_answer(spark, sf001):
    index = retrieval.corpus_index(spark, sf001)
    got = ask(spark, index, ["BMI 천식이 계속돼요", "bmi 천식이 계속돼요"])
    assert got[0].qa_id == got[1].qa_id and got[0].query_norm == got[1].query_norm


def test_all_scores_and_top_three_match_mllib(spark, sf001):
    mid, cid, sim = dense_scores(spark, sf001)
    row = {int(m): i for i, m in enumerate(mid)}
    col = {int(c): j for j, c in enumerate(cid)}
    pairs = retrieval.cosine_scores(spark, sf001).collect()
    assert len(pairs) == int((sim > 0).sum())
    for r in pairs:
        assert math.isclose(r.similarity, sim[row[r.msg_id], col[r.qa_id]], abs_tol=1e-9)
    for r in retrieval.top_k_matches(spark, sf001).collect():
        s = sim[row[r.msg_id]]
        order = np.lexsort((cid, -np.round(s, 9)))
        assert int(cid[order[r.rank - 1]]) == r.qa_id


def test_many_matches_leave_a_task_in_parts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "PAIR_BUDGET", 6)
    index = build_index(corpus(spark, [(i, f"ab c{i}", "r") for i in range(3)] + [(9, "x", "r")]), NO_RULES)
    texts = spark.createDataFrame([(f"ab c{i % 3} {i}",) for i in range(7)], "query_norm string")
    batch = scoring.pa.Table.to_batches(query_features(index, texts).select("query_norm", "wc", "cc").toArrow().combine_chunks())[0]
    rows = index.rows.toArrow()
    idf = index.word_idf_values, index.char_idf_values
    block = scoring.corpus_block(rows["qa_id"].to_numpy(), rows["wc"], rows["cc"], *idf)
    spec = ScoreSpec(mode="positive")
    parts = list(scoring.score_batches(block, batch, ["query_norm"], *idf, spec))
    assert max(map(len, parts)) <= 6
    whole = scoring.score_table(block, batch, ["query_norm"], *idf, spec)
    assert [r for p in parts for r in p.to_pylist()] == whole.to_pylist() and len(whole) > 6
