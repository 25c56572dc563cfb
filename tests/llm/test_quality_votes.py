import re
from collections import Counter

import pytest

from faqlens.llm.quality_votes import document_quality, judge_quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def metrics(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    return (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])


def test_counts_on_odd_texts(spark):
    run = "a b c d e f g h "
    texts = [None, "", " \t\x0b\x0c\r\n", "one", run + run, run + "x " + run + run, "a " * 50, "l 1\nl 1\n\n \nl 2\nl 1 ", "é# $% &|<>*", "🙂 x y " * 3, run * 4000, run[:-2], run + "i j " + run]
    docs = spark.createDataFrame([(i, t, 1, "w") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, words string")
    got = {r.doc_id: tuple(r)[1:7] for r in judge_quality(docs).collect()}
    assert got == {i: metrics(t) for i, t in enumerate(texts)}
    assert judge_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_all_documents(spark, data_root, table):
    folder = f"{data_root}/{table}"
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    rows = document_quality(spark, folder).collect()
    assert Counter((r.doc_id, *tuple(r)[1:7]) for r in rows) == Counter((r.doc_id, *metrics(r.text)) for r in texts)
    assert not any(r.kept and r.base_failed for r in rows)


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality AS sound")
    rows = document_quality(spark, folder).filter("not base_failed").join(labels, "doc_id").groupBy("sound", "kept").count().collect()
    found = {(r["sound"], r["kept"]): r["count"] for r in rows}
    assert found[1, True] / (found[1, True] + found.get((1, False), 0)) > 0.97
    assert found.get((0, False), 0) / (found.get((0, False), 0) + found.get((0, True), 0)) > 0.8
