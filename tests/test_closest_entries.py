"""Jobs that pick the closest entry, against cosines of plain Python dictionaries without hashing."""

import datetime as dt
import math
from collections import Counter

import pytest

from faqlens.plans import audit, retrieval, similarity
from faqlens.sources.tables import SCHEMAS

AT = dt.datetime(2026, 3, 1, 12)
# made-up entries and messages; entries 2 and 5 are the same question
ENTRIES = [(1, "red fox", "r1", "animal"), (2, "blue sky", "r2", " weather "), (3, "red sky night", "r3", "weather"), (4, "old fox den", "r4", "animal"), (5, "blue sky", "r5", None), (6, "night owl", "r6", "animal")]
MESSAGES = {1: "fox", 2: "BLUE sky", 3: "sky at night", 4: "owl den", 5: None, 6: "red", 7: "blue sky"}


def features(text):
    return Counter([("w", w) for w in text.split(" ")] + [("c", c) for c in text if c != " "])


def closest(text, corpus, eligible=None):
    """Id and similarity of the closest of ``{id: question}``, or of its ``eligible`` ids."""
    counts = {i: features(q) for i, q in corpus.items()}
    df = Counter(f for c in counts.values() for f in c)

    def weighed(c):
        return {f: n * math.log((len(corpus) + 1) / (df[f] + 1)) for f, n in c.items()}

    def cosine(a, b):
        norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(f, 0) for f, x in a.items()) / norm if norm else 0.0

    asked = weighed(features(text.lower()))
    return min(((i, cosine(asked, weighed(counts[i]))) for i in eligible or corpus), key=lambda m: (-round(m[1], 9), m[0]))


CORPUS = {i: q for i, q, *_ in ENTRIES}
LABELS = {i: label.strip() for i, _, _, label in ENTRIES if label}


@pytest.fixture()
def folder(spark, scratch):
    tables = {
        "suffix_rules": [],
        "qa_pairs": [(*entry, AT) for entry in ENTRIES],
        "chat_messages": [(i, i, 1, 1, AT, AT, "app", None, text) for i, text in MESSAGES.items()],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_wide_hash(spark, folder):
    got = {r.msg_id: r for r in retrieval.answer_questions_wide_hash(spark, folder).collect()}
    assert got.keys() == MESSAGES.keys() and got[5].qa_id is None
    for i, text in MESSAGES.items():
        if text:
            want, score = closest(text, CORPUS)
            assert got[i].qa_id == want and math.isclose(got[i].similarity, score, abs_tol=1e-9)


def test_message_categories(spark, folder):
    got = {r.msg_id: (r.category, r.qa_id) for r in similarity.message_categories(spark, folder).collect()}
    best = {i: closest(text, CORPUS, LABELS)[0] for i, text in MESSAGES.items() if text}
    assert got == {i: (LABELS[entry], entry) for i, entry in best.items()}


def test_category_accuracy(spark, folder):
    want = {label: [0, 0] for label in LABELS.values()}
    for i, label in LABELS.items():
        want[label][0] += 1
        want[label][1] += LABELS[closest(CORPUS[i], CORPUS, LABELS.keys() - {i})[0]] == label
    got = {r.category: [r.n, r.n_correct] for r in similarity.category_knn_accuracy(spark, folder).collect()}
    assert got == want


def test_duplicate_questions(spark, folder):
    got = sorted(map(tuple, audit.duplicate_questions(spark, folder).collect()))
    assert got == [(2, "blue sky", 2, 2, True), (5, "blue sky", 2, 2, False)]
