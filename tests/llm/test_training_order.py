import glob

import numpy as np
import tiktoken

from faqlens.llm.training_order import END_ID, RECORD_END, SHARD_SLOTS, SPLIT_PATTERN, document_training_order, in_training_order, load_ranks, permuted, read_from_slot, token_sequences, write_shards


def test_every_number_gets_one_slot():
    for n in (0, 1, 2, 3, 5, 16, 17, 1000, 65_537):
        slots = permuted(np.arange(n), n)
        assert sorted(slots) == list(range(n))
    slots = permuted(np.arange(10_000), 10_000)
    assert abs(np.corrcoef(slots, np.arange(10_000))[0, 1]) < 0.05
    assert (slots != permuted(np.arange(10_000), 10_000, key=2)).mean() > 0.99


def test_records_hold_every_token_and_have_one_stride(spark, scratch):
    ranks = load_ranks()
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "one", "a b " * 2000, "é 漢字 🙂", "one"]
    docs = spark.createDataFrame([(i, t, 5, "s") for i, t in enumerate(texts)], "doc_id long, text string, slot int, shard string").repartition(3)
    rows = in_training_order(token_sequences(docs, ranks, 64)).orderBy("slot").collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert {len(r.record) for r in rows} == {128}
    assert all(r.offset == (128 + len(RECORD_END)) * (r.slot % SHARD_SLOTS) for r in rows)
    write_shards(in_training_order(token_sequences(docs, ranks, 64)), f"{scratch}/shards")
    assert [x.tobytes() for x in read_from_slot(spark, f"{scratch}/shards", 0, 64)] == [bytes(r.record) for r in rows]
    assert sum(r.n_tokens < 64 for r in rows) <= 3  # one a task
    found = {i: [] for i in range(len(texts))}
    for r in rows:
        ids, at = np.frombuffer(r.record, "<u2"), 0
        for run in r.runs:
            found[run.doc_id].append((run.start, ids[at : at + run["size"]].tolist()))
            at += run["size"]
        assert at == r.n_tokens and (ids[at:] == END_ID).all()
    for i, text in enumerate(texts):
        parts = sorted(found[i])
        assert [start for start, _ in parts] == [sum(len(x) for _, x in parts[:k]) for k in range(len(parts))]
        assert [x for _, ids in parts for x in ids] == ([*encoding.encode_ordinary(text), END_ID] if text else [])
    assert in_training_order(token_sequences(docs.limit(0), ranks)).count() == 0


def test_reading_resumes_from_any_slot(spark, scratch):
    docs = spark.createDataFrame([(i, f"{i} a b " * 500) for i in range(12)], "doc_id long, text string")
    ordered = in_training_order(token_sequences(docs, load_ranks(), 1))
    write_shards(ordered, f"{scratch}/shards")
    rows = ordered.orderBy("slot").collect()
    ids = [int(np.frombuffer(r.record, "<u2")[0]) for r in rows]
    assert [r.slot for r in rows] == list(range(len(rows))) and len(rows) > 2 * SHARD_SLOTS
    for slot in (0, 5, SHARD_SLOTS - 1, SHARD_SLOTS, 2 * SHARD_SLOTS + 7, len(rows) - 1, len(rows)):
        assert [int(x[0]) for x in read_from_slot(spark, f"{scratch}/shards", slot, 1)] == ids[slot:]
    last = rows[SHARD_SLOTS + 3]
    file, = glob.glob(f"{scratch}/shards/part-{last.shard:05d}-*")
    with open(file, "rb") as shard:
        shard.seek(last.offset)
        assert shard.read(2) == last.record


def test_all_documents(spark, data_root):
    rows = document_training_order(spark, f"{data_root}/odd").orderBy("slot").select("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
