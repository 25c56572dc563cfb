from collections import Counter

import pytest

from corpus_pipeline import STAGES, run


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, scratch, table):
    folder = f"{data_root}/{table}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for i, (name, stage) in enumerate(STAGES):
        out = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            assert out.dtypes == docs.dtypes
        out.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        counts.append(docs.count())
    toxic, copies, near, _, encoded = counts[1:]
    assert counts[0] > toxic > copies > near > 0.6 * counts[0]
    assert encoded == counts[4] and docs.filter("size(ids) = 0 and score <> 0").isEmpty()


def test_rows_of_every_kind(spark, scratch):
    # Made-up documents; the long ones are near copies of each other.
    base = [f"word{i}" for i in range(200)]
    near = [(20 + i, " ".join([*base[:i], "changed", *base[i + 1 :]]), "en", "b", 1) for i in range(3)]
    rows = [(1, "same text", "en", "a", 9), (2, "same text", "en", "a", 9), (None, "other", None, None, None), (3, None, "en", "a", 0), (4, "", "en", "b", 0), *near]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (20, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = Counter(r.doc_id for r in run(spark, scratch).collect())
    assert 1 not in found and 21 not in found and 22 not in found
    assert set(found) <= {2, 20, None}


def test_repeated_ids_and_clashing_columns(spark, scratch):
    # Made-up documents: two different texts under one id, one of them a near copy, and two without an id.
    base = [f"word{i}" for i in range(200)]
    rows = [(1, " ".join(base), "a"), (2, " ".join([*base[:-1], "end"]), "a"), (2, "a text of its own", "a"), (None, "no id", "a"), (None, "none either", "b")]
    extra = "copy string, toxicity string, row string, key string, col string, of string"
    docs = spark.createDataFrame([(*r, *"xyzuvw") for r in rows], f"doc_id long, text string, source string, {extra}")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert sorted(r.text[:9] for r in docs.collect()) == ["a text of", "no id", "none eith", "word0 wor"]
    assert {tuple(r)[3:] for r in docs.collect()} == {tuple("xyzuvw")}
    mixed = STAGES[3][1](spark, docs, scratch)
    assert mixed.dtypes == docs.dtypes and mixed.count() <= 3 * docs.count()


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert run(spark, scratch).count() == 0
