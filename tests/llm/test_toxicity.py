import pyarrow as pa

from faqlens.llm.toxicity import document_toxicity, score_toxicity


def test_held_out_labels_are_recognised(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").toPandas()
    toxic, clean = rows[rows.toxic == 1], rows[rows.toxic == 0]
    # About a third of the toxic labels in this table are on texts like all others.
    assert toxic.predicted.mean() > 0.65
    assert clean.predicted.mean() < 0.005


def test_odd_rows_have_a_score(spark):
    # Made-up texts: the word "zork" marks the toxic ones.
    rows = [(i, ("Zork, " if i % 4 == 0 else "") + f"plain words number{i} here", int(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(1, None), (None, 1), (4, 0), (5, 7)], "doc_id long, toxic int")
    more = [(1000, None), (1001, ""), (1002, "  \n"), (1003, "plain " * 60_000 + "zork!"), (1004, "zork"), (1004, "zork"), (None, "fine")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t, _ in rows] + [(*m, 1, "x") for m in more], "doc_id long, text string, toxic int, draw string")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r.toxicity <= 1 for r in found)
    assert all((r.toxicity > 0.5) == ("zork" in (r.text or "").lower()) for r in found)
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert {r.toxicity for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
    assert pa.array([r.draw for r in found]).unique().to_pylist() == ["x"]
