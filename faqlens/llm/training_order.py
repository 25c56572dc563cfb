"""Write token sequences in one random order that training can read front to back.

Documents become token ids with an end mark, laid end to end within each task and cut into
sequences of a fixed length, so only a task's last sequence is padded. Each sequence knows the
runs of documents in it. Sequences are numbered from 0 to N - 1, and a keyed Feistel network permutes these
numbers: it permutes the next even power of two, and a number that lands at N or above walks
on until it falls below. So every sequence gets a slot of its own without any sort by random
numbers, and the key alone decides the order.

Slots are partitioned by range into shards of ``SHARD_SLOTS`` records, and each shard is written
as one binary file. All records have the same stride, a record and ``RECORD_END``, so record k of
a shard starts at k times the stride, and reading resumes from any slot.
The records are shuffled once, compressed one by one, to be written; the returned slots leave them out.
A null or empty text is in no sequence. Rows may repeat; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from faqlens.llm.word_hashes import mix, text_slices
from faqlens.sources.storage import new_work_dir, write_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 1024
SHARD_SLOTS = 8192
#: Spark's text writer puts raw bytes on any storage, but ends each record with a separator; two
#: bytes keep the ids aligned.
RECORD_END = "\n\n"
#: Records fetched at once when reading.
READ_RECORDS = 256
#: A free id of the vocabulary that fits two bytes: a document's end mark, and padding.
END_ID = 50256
ROUNDS, KEY = 4, 20_270_109
#: The sequence table is read twice and lies there until the shards are written, so it is packed tightly.
TABLE_OPTIONS = {"parquet.compression.codec.zstd.level": "9"}


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary of byte pairs, one base64 token and its rank per line."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def permuted(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """Slots from 0 to ``n - 1`` for the numbers from 0 to ``n - 1``, each used once."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``n_tokens, runs, record``: sequences of two-byte little-endian ids.

    Each of ``runs`` says that ``size`` tokens of ``doc_id``, from its ``start``-th on, lie in
    the record one after another.
    """
    kind = docs.schema["doc_id"].dataType
    runs_type = pa.list_(pa.struct([("doc_id", to_arrow_type(kind)), ("start", pa.int64()), ("size", pa.int32())]))

    def shaped(made: list[tuple[list[np.ndarray], list[tuple]]]) -> pa.RecordBatch:
        joined = [np.concatenate(ids) for ids, _ in made]
        return pa.record_batch(
            {
                "n_tokens": pa.array([len(ids) for ids in joined], pa.int32()),
                "runs": pa.array([[{"doc_id": d, "start": a, "size": n} for d, a, n in runs] for _, runs in made], runs_type),
                "record": pa.array([np.pad(ids, (0, length - len(ids)), constant_values=END_ID).tobytes() for ids in joined], pa.binary()),
            }
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        parts, runs, free = [], [], length
        for batch in (part for whole in batches for part in text_slices(whole)):
            made = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids, start = np.array([*encoding.encode_ordinary(text), END_ID] if text else [], "<u2"), 0
                while start < len(ids):
                    own = ids[start : start + free]
                    parts.append(own)
                    runs.append((doc_id, start, len(own)))
                    start, free = start + len(own), free - len(own)
                    if not free:
                        made.append((parts, runs))
                        parts, runs, free = [], [], length
            yield shaped(made)
        if parts:
            yield shaped([(parts, runs)])

    return docs.select("doc_id", "text").mapInArrow(encode, f"n_tokens int, runs array<struct<doc_id {kind.simpleString()}, start long, size int>>, record binary")


def in_training_order(sequences: DataFrame, key: int = KEY) -> DataFrame:
    """``sequences`` with their ``slot``, their ``shard`` and their ``offset`` in the shard's file."""
    # Row numbers hold the partition above and the place in it below; writing them fixes both.
    rows = write_table(sequences.withColumn("row", F.monotonically_increasing_id()), "sequences", "zstd", TABLE_OPTIONS)
    part, place = F.shiftright("row", 33), F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = rows.groupBy(part.alias("of")).count()
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    n = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, key))

    # One row of two numbers per partition.
    numbered = rows.withColumn("of", part).join(F.broadcast(starts), "of").withColumn("slot", slot(F.col("start") + place))
    stride = F.octet_length("record") + len(RECORD_END)
    return numbered.select(*sequences.columns, "slot", F.floor(F.col("slot") / SHARD_SLOTS).cast("long").alias("shard"), (F.pmod("slot", F.lit(SHARD_SLOTS)) * stride).alias("offset"))


def _compressed(records: pd.Series) -> pd.Series:
    """Each record on its own: after the shuffle its neighbours are others."""
    return records.map(zstandard.ZstdCompressor().compress)


def _decompressed(records: pd.Series) -> pd.Series:
    return records.map(zstandard.ZstdDecompressor().decompress)


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the records of ``in_training_order`` to the new folder ``path``, a file per shard.

    Partition k holds shard k. A file appears only once its task has ended well, so a task that
    is repeated leaves no second copy.
    """
    shards = (ordered.agg(F.max("shard")).first()[0] or 0) + 1
    compressed, decompressed = (F.pandas_udf(f, "binary") for f in (_compressed, _decompressed))
    records = ordered.select("shard", "slot", compressed("record").alias("record")).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    records.select(decompressed("record").cast("string")).write.text(path, compression="none", lineSep=RECORD_END)


def read_from_slot(spark: SparkSession, path: str, slot: int, length: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """The token ids of each sequence from ``slot`` on, read front to back."""
    jvm, stride = spark.sparkContext._jvm, 2 * length + len(RECORD_END)
    shard, place = divmod(slot, SHARD_SLOTS)
    while True:
        pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/part-{shard:05d}-*")
        storage = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = storage.globStatus(pattern)
        if not files:
            return
        left = files[0].getLen() - place * stride
        stream = storage.open(files[0].getPath())
        try:
            if left > 0:
                stream.seek(place * stride)
            while left > 0:
                size = min(left, READ_RECORDS * stride)
                data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream, size)
                yield from np.frombuffer(data, "<u2").reshape(-1, stride // 2)[:, :length]
                left -= size
        finally:
            stream.close()
        shard, place = shard + 1, 0


def document_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """The place in training order of all documents' token sequences, which are written as shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ordered = in_training_order(token_sequences(docs, load_ranks()))
    write_shards(ordered, new_work_dir(spark, "shards"))
    return ordered.drop("record")
