import hashlib
from collections import defaultdict

import pytest

from faqlens.llm.exact_duplicates import document_exact_duplicates, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    out = [(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    return sorted(out, key=str)


def test_copies_nulls_ties_and_long_texts(spark):
    rows = [(i, "same text") for i in range(3000)] + [(6000, None), (6001, ""), (6002, " "), (None, "x"), (None, None), (None, "y"), (5, "y"), (7, "z"), (7, "z"), (8, "é" * 200_000), (9, "é" * 200_000)]
    docs = spark.createDataFrame([(*r, 1, "d") for r in rows], "doc_id long, text string, salt int, digest string").repartition(9)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == expected(rows)
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_all_documents(spark, data_root, table):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_exact_duplicates(spark, f"{data_root}/{table}").collect()), key=str) == expected(rows)
