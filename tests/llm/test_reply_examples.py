import hashlib
from collections import defaultdict

import pytest

from faqlens.llm.reply_examples import conversation_digests, format_conversations, reply_examples, spell_out

SCHEMA = "conv_id long, turn int, role string, text string, position int, transcript string"


def key(value):
    return (value is not None, value)


def digests(rows):
    """Digests of each conversation straight from its rows."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((key(turn), role or "", text or ""))
    out = {}
    for conv_id, turns in found.items():
        turns.sort()
        every = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        out[conv_id] = (len(turns), hashlib.sha256(every.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


# Made-up turns that hold marks, escapes and blanks.
ODD = ["<|end|>", "<|role:assistant|>x", "\\", "\\s\\l\\p", "<", "<|", "|>", "a\\<|b", "", None, "é\n  ok ", "x" * 100_000]


def test_marks_inside_texts_read_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(ODD)]
    rows += [(2, 0, "a|b\\p<|", "only"), (3, 0, None, None), (3, 0, None, None), (None, None, "assistant", "<"), (4, 1, "assistant", "b"), (4, 0, "assistant", "a")]
    turns = spark.createDataFrame([(*r, 9, "t") for r in rows], SCHEMA)
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns).collect()}
    assert got == digests(rows)
    assert conversation_digests(turns.limit(0)).count() == 0


def test_every_reply_is_an_example_of_its_own(spark):
    rows = [(1, 0, "user", "q1"), (1, 1, "assistant", "a1"), (1, 2, "user", "q2"), (1, 3, "assistant", "a<|2"), (2, 0, "user", "q")]
    transcripts = format_conversations(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA))
    found = spell_out(reply_examples(transcripts), transcripts).orderBy("position").collect()
    assert [(r.conv_id, r.reply, r.prompt) for r in found] == [
        (1, "a1", "<|role:user|>q1<|end|><|role:assistant|>"),
        (1, "a<|2", "<|role:user|>q1<|end|><|role:assistant|>a1<|end|><|role:user|>q2<|end|><|role:assistant|>"),
    ]


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_all_conversations(spark, data_root, table):
    turns = spark.read.parquet(f"{data_root}/{table}/conversations.parquet")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns).collect()} == digests(rows)
