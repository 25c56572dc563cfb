"""Encode texts into the pieces of a SentencePiece vocabulary, with the N best segmentations.

All ways to cut a text into pieces form a lattice. Forward Viterbi gives the best score from
the text's start to every place. These scores tell a backward A* search exactly what any
partial path can still reach, so it finds the N best whole paths and leaves the rest alone.

No piece has a space after another character, so a text's lattice falls apart into chunks, a
word with its leading spaces each. A batch's distinct chunks go through Viterbi together in
NumPy, which keeps their best and second-best scores. A text's N best segmentations can only
differ from its best in the N - 1 chunks with the smallest such gap, so only these are
searched. The best is returned as piece ids and each further one as its differences.

Decoding restores every text exactly: characters without a piece are spelled in byte pieces.
A null or empty text has no pieces. Only the columns named are read, and ids play no part.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.llm.word_hashes import segment_hashes, text_slices, utf8_bytes

MODEL_FILE = "piece_bpe_32k.model"
BEST = 4
#: Longer chunks, such as unspaced scripts, are searched one by one.
BATCH_CHARACTERS = 32
SLOT_BITS = 18
#: Scores are multiples of one part in so many.
SCORE_STEPS = 2**20
#: Larger slices share more chunks and take more memory.
SLICE_BYTES = 2 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """A vocabulary: piece texts with a plain space for a word's start, their ids and scores."""

    texts: list[str]
    ids: list[int]
    scores: list[float]
    byte_ids: list[int]
    byte_score: float
    known: dict[str, int] = field(init=False)
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        if any(" " in text.lstrip(" ") for text in self.texts):
            raise ValueError("a piece has a space after another character")
        self.known = {text: i for i, text in enumerate(self.texts)}
        self.longest = max(map(len, self.texts))


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    Unigram models bring log-probabilities. Merge-based models bring ranks instead, which are
    taken for frequency ranks: by Zipf's law the score is minus the logarithm of the rank.
    Pieces that the model itself never produces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    of = {i: (model.id_to_piece(i).replace("▁", " "), model.get_score(i)) for i in range(model.get_piece_size())}
    byte_ids = [i for i in of if model.is_byte(i)]
    normal = [i for i in of if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and of[i][1] > -1e8]
    scores = np.array([of[i][1] for i in normal])
    if (scores == np.round(scores)).all():
        scores = -np.log(2 - scores)
    # Sums of such multiples are exact, so equally good paths look equal and the search ends early.
    scores = np.round(scores * SCORE_STEPS) / SCORE_STEPS
    return Pieces([of[i][0] for i in normal], normal, scores.tolist(), byte_ids, float(scores.min()) - 5.0)


def n_best(pieces: Pieces, text: str, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of a text by score: pieces by index, ``~c`` for character c."""
    steps: list[list[tuple[int, float, int]]] = [[]]
    reach = [0.0]
    for stop in range(1, len(text) + 1):
        into = [(stop - k, pieces.scores[p], p) for k in range(1, min(stop, pieces.longest) + 1) if (p := pieces.known.get(text[stop - k : stop])) is not None]
        if text[stop - 1] not in pieces.known:
            into.append((stop - 1, pieces.byte_score * len(text[stop - 1].encode()), ~ord(text[stop - 1])))
        steps.append(into)
        reach.append(max(reach[start] + score for start, score, _ in into))
    found, made = [], 0
    # Entries: what the whole path can reach, order of making, place, score so far, pieces behind.
    agenda: list[tuple] = [(-reach[-1], 0, len(text), 0.0, None)]
    while agenda and len(found) < n:
        _, _, place, score, behind = heapq.heappop(agenda)
        if place == 0:
            path = []
            while behind:
                piece, behind = behind
                path.append(piece)
            found.append((score, path))
            continue
        for start, own, piece in steps[place]:
            made -= 1
            heapq.heappush(agenda, (-(reach[start] + own + score), made, start, own + score, (piece, behind)))
    return found


class PieceTable:
    """Looks up many character runs at once, by a hash of their characters."""

    def __init__(self, pieces: Pieces) -> None:
        keys = np.array([self._key(text) for text in pieces.texts], np.uint64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.zeros(8, np.uint64))
        self.piece = np.append(order, np.zeros(8, np.int64))
        slots, first, counts = np.unique(self.keys[: len(keys)] >> np.uint64(64 - SLOT_BITS), return_index=True, return_counts=True)
        self.first = np.full(1 << SLOT_BITS, -1, np.int32)
        self.first[slots.astype(np.int64)] = first
        self.most = int(counts.max())

    @staticmethod
    def _key(text: str) -> int:
        key = 0
        for character in reversed(text):
            key = (key + ord(character) + 1) * int(_FACTOR) % 2**64
        return key

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are pieces, and which pieces they are."""
        first = self.first[(keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        at = np.flatnonzero(first >= 0)
        first, wanted = first[at], keys[at]
        piece = np.full(len(at), -1)
        for k in range(self.most):
            same = self.keys[first + k] == wanted
            piece[same] = self.piece[first[same] + k]
        hit = piece >= 0
        return at[hit], piece[hit]


def viterbi(pieces: Pieces, table: PieceTable, characters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best and second-best scores of many chunks, and the best one's pieces with their counts.

    ``characters`` holds the chunks' code points end to end; ``sizes`` falls from chunk to chunk.
    """
    n, most = len(sizes), int(sizes[0])
    starts = np.cumsum(sizes) - sizes
    scores, lengths = np.array(pieces.scores), np.array([len(t) for t in pieces.texts])
    best, second = np.full((2, most + 1, n), -np.inf)
    best[0] = 0
    chosen = np.zeros((most + 1, n), np.int64)
    for stop in range(1, most + 1):
        live = int(np.searchsorted(-sizes, -stop, "right"))
        keys = np.zeros(live, np.uint64)
        for k in range(1, min(stop, pieces.longest) + 1):
            character = characters[starts[:live] + stop - k]
            keys = (keys + character + np.uint64(1)) * _FACTOR
            at, piece = table.find(keys)
            _relax(best, second, chosen, stop, k, at, piece, scores[piece])
            if k == 1:
                spelled = np.ones(live, bool)
                spelled[at] = False
                at = np.flatnonzero(spelled)
                code = character[at].astype(np.int64)
                width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                _relax(best, second, chosen, stop, k, at, ~code, width * pieces.byte_score)
    place, each, path = sizes.copy(), np.arange(n), []
    while len(each):
        piece = chosen[place[each], each]
        path.append((each, piece))
        place[each] -= np.where(piece < 0, 1, lengths[piece])
        each = each[place[each] > 0]
    counts = np.zeros(n, np.int64)
    for each, _ in path:
        counts[each] += 1
    ends, flat = np.cumsum(counts), np.empty(int(counts.sum()), np.int64)
    for step, (each, piece) in enumerate(path, 1):
        flat[ends[each] - step] = piece
    return best[sizes, np.arange(n)], second[sizes, np.arange(n)], flat, counts


def _relax(best: np.ndarray, second: np.ndarray, chosen: np.ndarray, stop: int, size: int, at: np.ndarray, piece: np.ndarray, score: np.ndarray) -> None:
    """Extend the two best paths of the chunks ``at`` by one piece each."""
    via, old = best[stop - size, at] + score, best[stop, at]
    second[stop, at] = np.maximum(np.maximum(np.minimum(via, old), second[stop, at]), second[stop - size, at] + score)
    better = via > old
    best[stop, at[better]], chosen[stop, at[better]] = via[better], piece[better]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all runs of ``sizes`` from ``starts``, end to end."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


class Encoder:
    """Encodes slices of texts; made once per task."""

    def __init__(self, pieces: Pieces, best: int) -> None:
        self.pieces, self.best, self.table = pieces, best, PieceTable(pieces)
        self.ids = np.array(pieces.ids, np.int32)
        self.search = lru_cache(20_000)(lambda chunk: n_best(pieces, chunk, best))

    def spell(self, path: np.ndarray | list[int]) -> list[int]:
        """Piece ids of a path, with byte pieces for characters that have none."""
        return [i for p in path for i in ([int(self.ids[p])] if p >= 0 else [self.pieces.byte_ids[b] for b in chr(~p).encode()])]

    def encode(self, texts: pa.Array) -> pa.RecordBatch:
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, at = utf8_bytes(spaced)
        if not len(data):
            return self._batch(np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int32), np.zeros(len(texts)), [[] for _ in range(len(texts))])
        space, line = data == 0x20, data == 0x0A
        opens = space | line
        opens[1:] &= ~space[:-1] | line[1:]
        opens[1:] |= line[:-1]
        opens[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))
        code, _ = pd.factorize(segment_hashes(data, starts))
        one = np.empty(code.max() + 1, np.int64)
        one[code[::-1]] = np.arange(len(code))[::-1]

        letters = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)[one]
        order = np.argsort(-letters, kind="stable")
        one, letters = one[order], letters[order]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        code = rank[code]
        chunk = lambda i: data[starts[one[i]] : ends[one[i]]].tobytes().decode()

        long = int(np.searchsorted(-letters, -BATCH_CHARACTERS))
        found = [self.search(chunk(i)) if letters[i] < 1000 else n_best(self.pieces, chunk(i), self.best) for i in range(long)]
        best, second = [f[0][0] for f in found], [f[1][0] if len(f) > 1 else -np.inf for f in found]
        paths, counts = [p for f in found for p in f[0][1]], [len(f[0][1]) for f in found]
        if long < len(one):
            run = data[spread(starts[one[long:]], (ends - starts)[one[long:]])]
            characters = np.frombuffer(run.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
            more = viterbi(self.pieces, self.table, characters, letters[long:])
            best, second, paths, counts = (np.concatenate([a, b]) for a, b in zip((best, second, np.array(paths, np.int64), np.array(counts, np.int64)), more))
        best, second, paths, counts = np.asarray(best), np.asarray(second), np.asarray(paths), np.asarray(counts)

        width = np.ones(len(paths), np.int64)
        ids = self.ids[np.maximum(paths, 0)]
        if (spelled := np.flatnonzero(paths < 0)).size:
            written = [self.spell([int(p)]) for p in paths[spelled]]
            width[spelled] = [len(w) for w in written]
            ids = np.repeat(ids, width)
            ids[spread((np.cumsum(width) - width)[spelled], width[spelled])] = [i for w in written for i in w]
            counts = np.add.reduceat(width, np.cumsum(counts) - counts)
        first = np.cumsum(counts) - counts
        sizes = counts[code]
        tokens = ids[spread(first[code], sizes)]
        text_chunks = np.searchsorted(starts, at)
        token_at = np.concatenate([[0], np.cumsum(sizes)])
        score = np.concatenate([[0.0], np.cumsum(best[code])])
        gaps = best - second
        further = lambda i: self._further(chunk(i), ids[first[i] : first[i] + counts[i]].tolist())
        others = [self._others(code[a:b], gaps, further, token_at[a : b + 1] - token_at[a]) for a, b in zip(text_chunks[:-1], text_chunks[1:])]
        return self._batch(token_at[text_chunks], tokens, np.diff(score[text_chunks]), others)

    def _further(self, chunk: str, chosen: list[int]) -> list[tuple[float, list[int]]]:
        """What the chunk's other segmentations lose, with their ids; ``chosen`` may be one of several best."""
        found = self.search(chunk)
        spelled = [(found[0][0] - score, self.spell(path)) for score, path in found]
        return [one for one in spelled if one[1] != chosen][: self.best - 1]

    def _others(self, code: np.ndarray, gaps: np.ndarray, further: Callable[[int], list[tuple[float, list[int]]]], token_at: np.ndarray) -> list[dict]:
        """The second to N-th best segmentations of a text, as differences from the best."""
        own = gaps[code]
        near = np.argpartition(own, self.best - 2)[: self.best - 1] if len(own) >= self.best else np.arange(len(own))
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for i in sorted(near.tolist()):
            if np.isfinite(own[i]):
                more = [(loss + own_loss, (*changes, (i, ids))) for own_loss, ids in further(code[i]) for loss, changes in choices]
                choices = heapq.nsmallest(self.best, choices + more, key=lambda c: c[0])
        change = lambda i, ids: {"at": int(token_at[i]), "size": int(token_at[i + 1] - token_at[i]), "ids": ids}
        return [{"loss": max(loss, 0.0), "changes": [change(i, ids) for i, ids in changes]} for loss, changes in choices[1:]]

    @staticmethod
    def _batch(token_at: np.ndarray, tokens: np.ndarray, scores: np.ndarray, others: list[list[dict]]) -> pa.RecordBatch:
        ids = pa.ListArray.from_arrays(pa.array(token_at, pa.int32()), pa.array(tokens, pa.int32()))
        return pa.record_batch({"ids": ids, "score": pa.array(scores, pa.float64()), "others": pa.array(others, OTHERS)})


OTHERS = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
ENCODED = "ids array<int>, score double, others array<struct<loss double, changes array<struct<at int, size int, ids array<int>>>>>"


def encode_texts(docs: DataFrame, pieces: Pieces, best: int = BEST) -> DataFrame:
    """``doc_id`` and its text's best ``ids`` and ``score``; ``others`` are the next best.

    Each of ``others`` scores ``loss`` less and replaces, for each of its ``changes``, the
    ``size`` ids from place ``at`` of the best by its own ``ids``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces, best)
        for batch in (part for whole in batches for part in text_slices(whole, SLICE_BYTES)):
            found = encoder.encode(pc.fill_null(batch["text"], ""))
            yield pa.record_batch([batch["doc_id"], *found.columns], names=["doc_id", *found.schema.names])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ENCODED}")


def apply_changes(ids: list[int], changes: list[dict]) -> list[int]:
    """Piece ids of one of a text's further segmentations."""
    out = list(ids)
    for change in sorted(changes, key=lambda c: -c["at"]):
        out[change["at"] : change["at"] + change["size"]] = change["ids"]
    return out


def decode_ids(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` spell."""
    spelled = dict(zip(pieces.ids, (text.encode() for text in pieces.texts))) | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}

    @F.pandas_udf("string")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = np.zeros(max(spelled) + 1, np.int64)
        sizes[list(spelled)] = [len(s) for s in spelled.values()]
        table = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(len(sizes))), np.uint8)
        first = np.cumsum(sizes) - sizes
        for part in parts:
            yield pd.Series([table[spread(first[ids], sizes[ids])].tobytes().decode()[1:] for ids in part], dtype=object)

    return encoded.withColumn("decoded", decoded("ids"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents with their further segmentations, and the digest of the text they restore."""
    pieces = load_pieces()
    encoded = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), pieces), pieces)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "score", "ids", "others", F.sha2("decoded", 256).alias("decoded_sha256"))
