"""Pack tokenised documents into sequences of one length with next to no padding.

Only the histogram of lengths is packed, not the documents. Lengths are placed longest first,
each time into the packs that hold least so far. Packs with the same content share one count, so
thousands of equal documents are placed in one step, and the work depends on the sequence length
alone. Each step is a run: documents of one length, from one rank on, go to consecutive
sequences at one offset. A document finds its place by its rank among those of its length.

No more sequences are opened than all tokens need. A length that fits nowhere once these are
open is cut: it fills up the shortest pack, and its rest is placed later as a shorter length. So
all sequences but the last are full, and texts are cut only where that saves padding.

A document's tokens are those of its text and an end mark. A null or empty text has the end mark
alone. Repeated rows are documents of their own; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from faqlens.llm.word_hashes import text_slices
from faqlens.sources.storage import write_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 2048, 1
#: Larger slices share more words and take more memory.
SLICE_BYTES = 4 << 20
#: Rank offsets of up to so many rows, under 50 bytes each, are sent to every task.
BROADCAST_ROWS = 200_000
#: Letters that are one character in every normal form that composes.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
SPELLED = {code: _BYTES.pre_tokenize_str(chr(code).lower())[0][0] for code in range(ord("A"), ord("ÿ") + 1) if chr(code).isalpha()}
RUN = np.dtype([(name, np.int64) for name in ("length", "rank", "size", "sequence", "offset", "taken", "rest_rank")])


def load_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer that drops white space, ignores case and parts letters from other characters."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        text = file.read()
    tokenizer = Tokenizer.from_str(text)
    whole, parts = (tokenizer.encode_batch(words, add_special_tokens=False) for words in (["One, two"], ["one", ",", "two"]))
    if whole[0].ids != [i for part in parts for i in part.ids]:
        raise ValueError("the tokenizer does not encode words one by one")
    return text


def encode_words(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and where each text's ids start (and the last end).

    Each distinct word is encoded once, without the punctuation behind it. Words of Latin letters
    go straight to the vocabulary's merges: all that the tokenizer changes in them is case, and
    ``SPELLED`` has their letters as the merges know them.
    """
    parted = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z])([.,:;!?])", r"\1 \2")
    words = pc.ascii_split_whitespace(parted)
    coded = words.flatten().dictionary_encode()
    plain = pc.match_substring_regex(coded.dictionary, f"^[{LATIN}]+$")
    others = iter(tokenizer.encode_batch_fast(coded.dictionary.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False))
    merges = tokenizer.model
    flat: list[int] = []
    stops = [0]
    for word, own in zip(coded.dictionary.to_pylist(), plain.to_pylist()):
        flat += [t.id for t in merges.tokenize(word.translate(SPELLED))] if own else next(others).ids
        stops.append(len(flat))
    first, sizes = np.array(stops[:-1], np.int64), np.diff(stops)
    code = coded.indices.to_numpy()
    own = sizes[code]
    ends = np.concatenate([[0], np.cumsum(own)])
    ids = np.array(flat, np.uint32)[np.repeat(first[code] - ends[:-1], own) + np.arange(ends[-1])]
    starts = words.offsets.to_numpy()
    return ids, ends[starts - starts[0]]


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, size, doc_tokens, ids, part, place``: documents in pieces of up to ``length``.

    ``ids`` are little-endian 32-bit numbers. ``place`` numbers the pieces of one size within
    the task ``part``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core already
        tokenizer, part, placed = Tokenizer.from_str(tokenizer_json), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in (part for whole in batches for part in text_slices(whole, SLICE_BYTES)):
            ids, at = encode_words(tokenizer, batch["text"])
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            tokens = np.diff(at)
            pieces = -(-tokens // length)
            row = np.repeat(np.arange(len(batch)), pieces)
            start = length * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            size = np.minimum(tokens[row] - start, length)
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=length + 1)
            place = np.empty_like(order)
            place[order] = np.arange(len(order)) + np.repeat(placed - (np.cumsum(counts) - counts), counts)
            placed += counts
            bounds = pa.array(4 * np.append(at[row] + start, at[-1]), pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row)),
                    "start": pa.array(start),
                    "size": pa.array(size),
                    "doc_tokens": pa.array(tokens[row]),
                    "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, bounds.buffers()[1], pa.py_buffer(ids.tobytes())]),
                    "part": pa.array(np.full(len(row), part, np.int32)),
                    "place": pa.array(place),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, start long, size long, doc_tokens long, ids binary, part int, place long")


def pack_lengths(counts: dict[int, int], length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The runs that place ``counts[size]`` pieces of every size, sorted by length and rank.

    A run places ``size`` pieces of one length from ``rank`` on into the sequences from
    ``sequence`` on, ``taken`` tokens of each at ``offset``. What is not taken goes on as pieces
    of the shorter length from ``rest_rank`` on.
    """
    waiting = defaultdict(int, counts)
    total = sum(size * n for size, n in counts.items())
    unopened, opened, runs = -(-total // length), 0, []
    # Packs with free tokens: (-free, first sequence) and how many consecutive sequences.
    packs: list[tuple[int, int, int]] = []
    for size in range(length, 0, -1):
        rank, left = 0, waiting[size]
        while left:
            if unopened and (not packs or -packs[0][0] < size):
                first, n, free = opened, min(left, unopened), length
                opened, unopened = opened + n, unopened - n
            else:
                free, first, many = heapq.heappop(packs)
                free, n = -free, min(left, many)
                if n < many:
                    heapq.heappush(packs, (-free, first + n, many - n))
            taken, rest = min(size, free), 0
            if taken < size:
                rest = waiting[size - taken]
                waiting[size - taken] += n
            if taken < free:
                heapq.heappush(packs, (taken - free, first, n))
            runs.append((size, rank, n, first, length - free, taken, rest))
            rank, left = rank + n, left - n
    return np.array(runs, RUN)


def placed_pieces(runs: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Where pieces go: ``piece, start, taken, sequence, offset`` arrays, one yield per cut."""
    most = int(runs["rank"].max(initial=0) + runs["size"].max(initial=0)) + 1
    keys = runs["length"] * most + runs["rank"]
    piece, start = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    while len(piece):
        run = runs[np.searchsorted(keys, sizes * most + ranks, "right") - 1]
        step = ranks - run["rank"]
        yield piece, start, run["taken"], run["sequence"] + step, run["offset"]
        more = run["taken"] < sizes
        piece, start, sizes, ranks = piece[more], (start + run["taken"])[more], (sizes - run["taken"])[more], (run["rest_rank"] + step)[more]


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: where every token goes.

    Each row is a run of a document's tokens, from its ``start``-th on, that lies at ``offset``
    of a sequence. A sequence's rows follow each other without a gap from offset 0.
    """
    pieces = write_table(token_pieces(docs, tokenizer_json, length, end_id), "token_pieces")
    counts = write_table(pieces.groupBy("size", "part").agg(F.count("*").alias("n")), "piece_counts")
    # At most one row per length.
    histogram = {row["size"]: row.n for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    runs = np.sort(pack_lengths(histogram, length), order=["length", "rank"])
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    if counts.count() <= BROADCAST_ROWS:
        first = F.broadcast(first)
    ranked = pieces.join(first, ["size", "part"]).select("doc_id", "start", "size", "doc_tokens", "ids", (F.col("first") + F.col("place")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, start, taken, sequence, offset in placed_pieces(runs, batch["size"].to_numpy(), batch["rank"].to_numpy()):
                of = batch.take(pa.array(piece))
                ids = [i[4 * a : 4 * (a + n)] for i, a, n in zip(of["ids"].to_pylist(), start.tolist(), taken.tolist())]
                yield pa.record_batch(
                    {
                        "doc_id": of["doc_id"],
                        "start": pa.array(of["start"].to_numpy() + start),
                        "length": pa.array(taken),
                        "ids": pa.array(ids, pa.binary()),
                        "doc_tokens": of["doc_tokens"],
                        "sequence_id": pa.array(sequence),
                        "offset": pa.array(offset),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_packs(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents' tokens lie in sequences of 2,048, with a checksum of each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), load_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
