import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faqlens.llm.shortest_packs import document_packs, encode_words, load_tokenizer, pack_documents, pack_lengths, placed_pieces

TOKENIZER = Tokenizer.from_str(load_tokenizer())


def token_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, documents, length):
    """Every document comes back whole, and only the last sequence has room left."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(documents[r.doc_id])
    for doc_id, ids in documents.items():
        own = sorted(pieces.pop(doc_id))
        assert [start for start, *_ in own] == np.cumsum([0, *(n for _, n, _ in own)])[:-1].tolist()
        assert [i for *_, part in own for i in part] == ids
    assert not pieces
    filled = []
    for sequence in range(len(sequences)):
        own = sorted(sequences[sequence])
        assert [offset for offset, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        filled.append(sum(n for _, n in own))
    assert max(filled) <= length and sum(length - n for n in filled) < length


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aZJ.,;' \t\n\x0b\u030c\u0308'sé٣ß<|>")), max_size=30), max_size=5))
def test_words_encode_like_whole_texts(texts):
    texts = [*texts, "x <|endoftext|>y", "", "Élan ÀÿßØ naïve. Œuf"]
    ids, at = encode_words(TOKENIZER, pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [token_ids(t)[:-1] for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40), max_size=16))
def test_runs_fill_all_sequences_but_the_last(counts):
    runs = np.sort(pack_lengths(counts, 16), order=["length", "rank"])
    sizes = np.repeat(np.array([*counts], np.int64), [*counts.values()])
    ranks = np.concatenate([np.arange(n) for n in counts.values()] or [np.empty(0, np.int64)])
    taken, cells = np.zeros(len(sizes), int), set()
    for piece, start, size, sequence, offset in placed_pieces(runs, sizes, ranks):
        assert (taken[piece] == start).all()
        taken[piece] += size
        for s, o, n in zip(sequence.tolist(), offset.tolist(), size.tolist()):
            new = {(s, o + i) for i in range(n)}
            assert not cells & new
            cells |= new
    assert (taken == sizes).all()
    total = int(sizes.sum())
    assert {s for s, _ in cells} == set(range(-(-total // 16))) and all(o < 16 for _, o in cells)


def test_odd_documents(spark):
    # Made-up texts; one is longer than several sequences, and one id has no text.
    texts = {1: None, 2: "", 3: " \t\n", 4: "One two, THREE!", 5: "a b " * 5000, 6: "Same", 7: "Same", None: "no id"}
    rows = [(i, t, "x", 1, 2) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int, start int").repartition(3)
    check(pack_documents(docs, load_tokenizer(), length=64).collect(), {i: token_ids(t) for i, t in texts.items()}, 64)
    assert pack_documents(docs.limit(0), load_tokenizer()).count() == 0


def test_all_documents(spark, sf01):
    documents = {r.doc_id: token_ids(r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = document_packs(spark, sf01).collect()
    for r in rows:
        own = np.array(documents[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (len(own), zlib.crc32(own.tobytes()), len(documents[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
    total = sum(map(len, documents.values()))
    assert sum(r.length for r in rows) == total
    assert {r.sequence_id for r in rows} == set(range(-(-total // 2048)))
    assert len(rows) - len(documents) < 2 * total / 2048  # few cuts beside those of long documents
