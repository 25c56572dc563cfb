import re
from collections import defaultdict

import numpy as np
import pytest

from faqlens.llm.source_mix import document_mix, fit_budget, mix_sources


def targets(sizes):
    """Shares by weight; whoever is over three times its size stops there, and the rest share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        each = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if each * weight[s] > 3 * sizes[s]}
        if not over:
            return out | {s: each * weight[s] for s in open_}
        for s in over:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
        open_ -= over
    return out


def check(docs, rows):
    of = defaultdict(list)
    words = {}
    for doc_id, text, source in docs:
        n = len(re.findall("[^\x20\x09-\x0D]+", text or ""))
        of[source].append(n)
        words[doc_id] = (n, source)
    goal = targets({s: sum(v) for s, v in of.items()})
    taken = defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        n, source = words[r.doc_id]
        assert (r.size, r.source_size) == (n, sum(of[source]))
        assert r.target == pytest.approx(goal[source])
        assert r.taken <= 3 * r.size and (r.taken % r.size == 0 if r.size else r.taken == 0)
        taken[source] += r.taken
    for source, target in goal.items():
        assert abs(taken[source] - target) <= max(1, min((n for n in of[source] if n), default=0))


def test_budgets_are_met_to_the_word():
    draw = np.random.default_rng(1)
    for _ in range(50):
        lengths = np.unique(draw.integers(1, 400, 60))
        counts = draw.integers(1, 30, len(lengths))
        budget = int(draw.integers(0, (lengths * counts).sum()))
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and budget - (lengths * taken).sum() in (0, 1)
    # Sums of 6 and 10 up to 23: 22 is the largest.
    assert fit_budget(np.array([6, 10]), np.array([3, 2]), 23).tolist() == [2, 1]


def test_small_null_and_wordless_sources(spark):
    docs = [(i, "w " * (i % 7), "b") for i in range(300)] + [(1000 + i, "x y", "a") for i in range(5)] + [(2000 + i, "x", None) for i in range(90)]
    docs += [(3000, None, "empty"), (3001, " ", ""), (3002, "long " * 50_000, "z")]
    frame = spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, source string, size int, key string")
    check(docs, mix_sources(frame).collect())
    assert mix_sources(frame.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.01"])
def test_all_documents(spark, data_root, table):
    folder = f"{data_root}/{table}"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    rows = document_mix(spark, folder)
    check(docs, rows.collect())
    assert rows.exceptAll(document_mix(spark, folder)).isEmpty()
