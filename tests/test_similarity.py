"""Corpus-to-corpus jobs against a dense NumPy self-similarity matrix and a union-find."""

import math

import numpy as np

from faqlens.plans import retrieval, similarity


def corpus_matrix(spark, data_dir):
    index = retrieval.corpus_index(spark, data_dir)
    ids = sorted(r.qa_id for r in index.rows.select("qa_id").collect())
    pos = {q: i for i, q in enumerate(ids)}
    m = np.zeros((len(ids), 2 * index.n_buckets))
    for r in index.postings().collect():
        m[pos[r.qa_id], r.feature] = r.weight
    norms = np.linalg.norm(m, axis=1)
    den = np.outer(norms, norms)
    sim = np.where(den > 0, (m @ m.T) / np.where(den > 0, den, 1.0), 0.0)
    return np.array(ids), sim


def test_pairs_groups_and_self_retrieval(spark, odd):
    ids, sim = corpus_matrix(spark, odd)
    r9 = np.round(sim, 9)
    want = {(int(ids[i]), int(ids[j])) for i in range(len(ids)) for j in range(i + 1, len(ids)) if r9[i, j] >= 0.9}
    got = {(r.qa_id_a, r.qa_id_b) for r in similarity.near_duplicate_pairs(spark, odd).collect()}
    assert got == want

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in want:
        parent[find(a)] = find(b)
    members = {}
    for n in {x for p in want for x in p}:
        members.setdefault(find(n), []).append(n)
    expect = {n: (min(g), len(g)) for g in members.values() for n in g}
    groups = {r.qa_id: (r.group_id, r.group_size) for r in similarity.near_duplicate_groups(spark, odd).collect()}
    assert groups == expect

    best = {r.qa_id: (r.best_qa_id, r.similarity) for r in similarity.corpus_self_retrieval(spark, odd).collect()}
    assert len(best) == len(ids)
    for i, q in enumerate(ids):
        key = r9[i].copy()
        key[i] = -1.0
        j = np.lexsort((ids, -key))[0]
        assert best[int(q)][0] == int(ids[j])
        assert math.isclose(best[int(q)][1], sim[i, j], abs_tol=1e-9)


def test_term_reports_against_python(spark, odd):
    from collections import Counter

    from faqlens.plans import audit

    corpus_words = {r.qa_id: r.words for r in retrieval.word_tokens(spark, odd).collect()}
    corpus_terms = {t for ws in corpus_words.values() for t in ws}
    df = Counter(t for ws in corpus_words.values() for t in set(ws))
    report = {r.term: (r.term_doc_freq, r.bucket_doc_freq) for r in audit.idf_term_report(spark, odd).collect()}
    assert set(report) == corpus_terms
    assert all(report[t][0] == df[t] and report[t][1] >= df[t] for t in corpus_terms)

    from faqlens.functions import text
    from pyspark.sql import functions as F

    msgs = retrieval.messages(spark, odd).filter("text is not null")
    rules = retrieval.rules_of(spark, odd)
    toks = msgs.select("msg_id", text.word_tokens(text.normalise(F.lower("text"), rules)).alias("w")).collect()
    counts = Counter(t for r in toks for t in set(r.w) if t != "" and t not in corpus_terms)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.term, r.n_messages) for r in audit.uncovered_terms(spark, odd).orderBy("rank").collect()]
    assert got == ranked
