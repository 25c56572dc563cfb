from collections import defaultdict

from faqlens.llm.hash_shards import ROW_BYTES, assign_shards, document_shards, write_shards


def check(rows, limit, count):
    """Shards are a prefix-free cover, hold what they say, and split only where they had to."""
    assert len(rows) == count
    held = defaultdict(int)
    for r in rows:
        held[r.shard] += r.bytes
        assert len(r.shard) == r.depth
    docs = defaultdict(int)
    for r in rows:
        docs[r.shard] += 1
    for r in rows:
        assert (r.shard_bytes, r.shard_docs) == (held[r.shard], docs[r.shard])
        assert r.shard_bytes <= limit or r.shard_docs == 1
    for shard in held:
        assert not any(shard[:k] in held for k in range(len(shard)))
        if shard:
            assert sum(size for other, size in held.items() if other.startswith(shard[:-1])) > limit


def test_only_full_shards_split(spark):
    rows = [(i, "x" * (i % 90)) for i in range(2000)] + [(7, "hot")] * 1500 + [(None, None)] * 500 + [(9999, "y" * 50_000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, bytes int, depth int")
    check(assign_shards(docs, 4000).collect(), 4000, len(rows))
    check(assign_shards(docs, 1 << 30).collect(), 1 << 30, len(rows))
    assert assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_all_columns(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * 100, i * 2) for i in range(300)], "doc_id long, text string, other int")
    write_shards(docs, f"{scratch}/shards", 50 * (100 + ROW_BYTES))
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select("shard").distinct().count() > 5
    assert sorted(map(tuple, back.select("doc_id", "text", "other").collect())) == sorted(map(tuple, docs.collect()))


def test_all_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert document_shards(spark, f"{data_root}/sf0.01").count() == docs.count()
    check(assign_shards(docs, 100_000).collect(), 100_000, docs.count())
