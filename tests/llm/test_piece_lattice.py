import random

import pytest

from faqlens.llm.piece_lattice import apply_changes, decode_ids, document_pieces, encode_texts, load_pieces, n_best


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def every_segmentation(pieces, text):
    """All ways to cut a text into pieces, as (score, pieces), by plain recursion."""
    if not text:
        return [(0.0, [])]
    out = []
    for k in range(1, len(text) + 1):
        piece = pieces.known.get(text[:k])
        if piece is not None:
            out += [(pieces.scores[piece] + score, [piece, *rest]) for score, rest in every_segmentation(pieces, text[k:])]
        elif k == 1:
            own = pieces.byte_score * len(text[0].encode())
            out += [(own + score, [~ord(text[0]), *rest]) for score, rest in every_segmentation(pieces, text[1:])]
    return out


def test_search_finds_the_best_of_all_segmentations(pieces):
    draw = random.Random(3)
    for _ in range(60):
        text = "".join(draw.choice("then r\nié▁🙂") for _ in range(draw.randrange(1, 10)))
        every = sorted(every_segmentation(pieces, text), reverse=True)
        found = n_best(pieces, text, 5)
        assert [s for s, _ in found] == pytest.approx([s for s, _ in every[:5]])
        assert all(any(path == p for _, p in every) for _, path in found)
        assert len({tuple(path) for _, path in found}) == min(5, len(every))


def test_texts_come_back_and_further_segmentations_are_next_best(spark, pieces):
    draw = random.Random(4)
    # Made-up texts with blanks, marks of the vocabulary itself and characters without a piece.
    texts = [None, "", " ", "  \n", "▁a ▁", "<0x41> <s>", "é\r\n漢字 🙂🙂", "x" * 3000, "the " * 30_000, "same", "same"]
    texts += ["".join(draw.choice("the an\n er🙂é\t") for _ in range(draw.randrange(40))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, ids string, score double")
    rows = {r.doc_id: r for r in decode_ids(encode_texts(docs, pieces), pieces).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row = rows[i]
        assert row.decoded == (text or "")
        if text and len(text) < 100:
            best = n_best(pieces, " " + text, 4)
            assert [row.score, *(row.score - o.loss for o in row.others)] == pytest.approx([s for s, _ in best])
            spelled = {tuple(row.ids), *(tuple(apply_changes(row.ids, [c.asDict() for c in o.changes])) for o in row.others)}
            assert len(spelled) == len(best)
    assert encode_texts(docs.limit(0), pieces).count() == 0


def test_long_texts_without_spaces(pieces):
    # With rounding errors in the scores, equal paths would look different and the search would never end.
    for text in ("a" * 100_000, "ab" * 50_000, "thenation" * 10_000):
        found = n_best(pieces, text, 4)
        assert len(found) == 4 and all("".join(pieces.texts[p] for p in path) == text for _, path in found)
        assert [score for score, _ in found] == [sum(pieces.scores[p] for p in path) for _, path in found]


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_all_documents_come_back(spark, data_root, table):
    folder = f"{data_root}/{table}"
    texts = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS sha")
    found = document_pieces(spark, folder).selectExpr("doc_id", "decoded_sha256 AS sha")
    assert found.exceptAll(texts).isEmpty() and texts.exceptAll(found).isEmpty()
