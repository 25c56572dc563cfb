import numpy as np
import pyarrow as pa

from faqlens.llm.language_id import WINDOW, document_languages, identify_language, windows


def test_windows_hold_every_byte():
    texts = [None, "", "é" * 300, "a", "b" * WINDOW]
    rows, text = windows(pa.array(texts))
    for i, t in enumerate(texts):
        data = rows[text == i].tobytes()
        assert data.rstrip(b"\0") == (t or "").encode() and len(data) % WINDOW == 0


def test_held_out_languages_are_recognised(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(known, "doc_id").filter("held_out").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97


def test_odd_rows(spark):
    # Made-up texts in two made-up languages.
    draw = np.random.default_rng(2)
    rows = [(i, " ".join(draw.choice(["kapo", "tiku", "pako"] if i % 2 else ["shlee", "wremm", "yool"], 20)), ["aa", "bb"][i % 2]) for i in range(200)]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "", "cc"), (902, "kapo", None)], "doc_id long, text string, lang string")
    texts = [(0, None, ""), (1, "", ""), (2, " 12 !?", ""), (3, "wremm yool " * 20_000, ""), (4, "pako tiku kapo tiku kapo", ""), (None, "shlee yool wremm", "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang_score string")
    found = identify_language(docs.drop("lang_score"), labelled).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: (r.doc_id is None, r.doc_id))] == ["und", "und", "und", "aa", "bb", "aa"]
    assert all(0 <= r.lang_score <= 1 for r in found)
    assert identify_language(docs.limit(0), labelled).count() == 0
    assert {r.lang_pred for r in identify_language(docs, labelled.limit(0)).collect()} == {"und"}
