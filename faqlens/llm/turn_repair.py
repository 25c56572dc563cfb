"""Repair the turn order of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user turn and an
assistant turn. Rows can be kept, given another role or deleted, and empty turns can be
inserted. Blank rows and repetitions of an earlier row must go; keeping a text that breaks off
costs extra.

The repair is a lightest derivation in Knuth's sense. An item says how many rows are dealt with
and what role the repaired turns end in. A deduction joins an item with an edit into a new item,
whose weight is both costs added and both audits (one letter per edit) joined. Such a weight is
never below that of its parts and keeps their order, so an agenda that pops the lightest item
first finalises every item with its lightest derivation, and can stop at the goal. Equal costs
go to the audit that sorts first.

A conversation may be of any length. Rows are sorted once over all conversations and fall into
blocks of up to ``BLOCK_ROWS``. Each block is derived by itself, from each role that may come
before it, and a second agenda joins the blocks' derivations, so no task works through all rows
of a large conversation. Blocks that look alike, and most do, are derived once per task.

Rows follow ``turn`` (nulls first), then role and text. A null text is blank; a role counts by
its first letter, and a null or unknown one must be changed or deleted. Rows with a null
``conv_id`` form one conversation. Only ``conv_id``, ``turn``, ``role`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from faqlens.sources.storage import write_table

BLOCK_BITS = 8
BLOCK_ROWS = 1 << BLOCK_BITS
RELABEL, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
#: What the repaired turns so far end in: nothing, or a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: Which turns may follow, and where a conversation may end.
NEXT = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COMPLETE = (NOTHING, ASSISTANT)

SPANS = "array<struct<before int, after int, cost long, audit string>>"
PLAN = "struct<cost long, audit string, parts array<struct<first_row long, before int, initials string, audit string>>>"
TURNS = "array<struct<place int, role string>>"


class Edit(NamedTuple):
    """Deals with ``rows`` more rows and leaves the turns ending in ``after``."""

    cost: int
    audit: str
    rows: int
    after: int


class Derivation(NamedTuple):
    """The lightest way to an item, the item before it and the last edit's audit."""

    cost: int
    audit: str
    previous: tuple[int, int] | None
    edit: str


def lightest_derivations(edits: list[dict[int, list[Edit]]], before: int, goals: Iterable[int] = ()) -> dict[tuple[int, int], Derivation]:
    """Items ``(rows, role)`` with their lightest derivations, up to the first goal that is final.

    ``edits[rows][role]`` can follow an item. Goals are roles to end in after the last row;
    without any, every item is derived. The first goal reached is the last item returned.
    """
    final: dict[tuple[int, int], Derivation] = {}
    agenda: list[tuple] = [(0, "", (0, before), (-1, -1), "")]
    while agenda:
        cost, audit, item, previous, last = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = Derivation(cost, audit, previous if previous[0] >= 0 else None, last)
        rows, role = item
        if rows == len(edits) - 1 and role in goals:
            break
        for edit in edits[rows][role]:
            heapq.heappush(agenda, (cost + edit.cost, audit + edit.audit, (rows + edit.rows, edit.after), item, edit.audit))
    return final


def row_edits(role: str, fault: str) -> dict[int, list[Edit]]:
    """What may be done with a row of this initial; ``x`` must go, ``t`` breaks off."""
    out = {}
    for before in NEXT:
        options = [Edit(DELETE, "D", 1, before)]
        if fault != "x":
            extra = BROKEN_OFF if fault == "t" else 0
            options += [Edit(extra, "K", 1, after) for after in NEXT[before] if ROLES[after][0] == role]
            options += [Edit(extra + RELABEL, "R", 1, after) for after in NEXT[before] if after != SYSTEM]
        out[before] = options
    return out


@lru_cache(100_000)
def block_spans(roles: str, faults: str) -> list[dict]:
    """The lightest derivation over a block, for each role before it and each role after it."""
    inserts = {before: [Edit(INSERT, "I", 0, after) for after in NEXT[before] if after != SYSTEM] for before in NEXT}
    edits = [{b: own[b] + inserts[b] for b in NEXT} for own in (*map(row_edits, roles, faults), dict.fromkeys(NEXT, []))]
    return [
        {"before": before, "after": after, "cost": found.cost, "audit": found.audit}
        for before in NEXT
        for (rows, after), found in lightest_derivations(edits, before).items()
        if rows == len(roles)
    ]


def join_blocks(blocks: list[dict]) -> dict:
    """The lightest repair of a conversation from its blocks, with each block's share of it."""
    edits: list[dict[int, list[Edit]]] = [{before: [] for before in NEXT} for _ in range(len(blocks) + 1)]
    for at, block in enumerate(blocks):
        for span in block["spans"]:
            edits[at][span["before"]].append(Edit(span["cost"], span["audit"], 1, span["after"]))
    final = lightest_derivations(edits, NOTHING, COMPLETE)
    found = goal = list(final.values())[-1]
    parts = []
    while found.previous is not None:
        at, before = found.previous
        parts.append({"first_row": blocks[at]["first_row"], "before": before, "initials": blocks[at]["initials"], "audit": found.edit})
        found = final[found.previous]
    return {"cost": goal.cost, "audit": goal.audit, "parts": parts[::-1]}


@lru_cache(100_000)
def repaired_turns(before: int, initials: str, audit: str) -> list[dict]:
    """The turns that a block's edits leave: the row's place in the block, and the role if it is new."""
    out, place = [], 0
    for letter in audit:
        if letter != "D":
            kept_system = letter == "K" and initials[place] == "s"
            before = SYSTEM if kept_system else ASSISTANT if before == USER else USER
            out.append({"place": None if letter == "I" else place, "role": None if letter == "K" else ROLES[before]})
        place += letter != "I"
    return out


def arrow_function(function: Callable[..., object], kind: str) -> Callable[..., Column]:
    """A column function that applies ``function`` to each row's values; structs come as dicts."""
    arrow = to_arrow_type(DataType.fromDDL(kind))

    @F.arrow_udf(kind)
    def apply(first: pa.Array, *more: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *(values.to_pylist() for values in (first, *more)))), arrow)

    return apply


def ordered_rows(turns: DataFrame) -> DataFrame:
    """``row, conv_id, turn, role, text, initial, fault`` in one order over all conversations.

    ``fault`` is a row's first of blank, duplicate (of an earlier row's role and text) and
    truncated, or null.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").orderBy("conv_id", "turn", "role", "text")
    rows = write_table(ordered.withColumn("row", F.monotonically_increasing_id()), "turns")
    # Equal rows are counted down before the shuffle, however many there are.
    first = rows.groupBy("conv_id", "role", "text").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    letters = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    fault = F.when(letters == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~letters.rlike(r"[.!?]\z"), "truncated")
    initial = F.left("role", F.lit(1))
    return rows.join(first, "row", "left").select(*rows.columns, F.when(initial.isin("s", "u", "a"), initial).otherwise(".").alias("initial"), fault.alias("fault"))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Per conversation of ``ordered_rows``: ``conv_id, initials, blank, duplicate, truncated, cost, audit, parts``."""

    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")
    faults = ("blank", "duplicate", "truncated")
    # Row numbers of one partition are consecutive, so a block has its rows one after another.
    blocks = rows.groupBy("conv_id", F.shiftright("row", BLOCK_BITS).alias("block")).agg(
        F.min("row").alias("first_row"),
        F.sort_array(F.collect_list(F.struct("row", "initial", mark.alias("mark")))).alias("rows"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in faults),
    )
    signed = blocks.withColumns({"initials": F.array_join("rows.initial", ""), "marks": F.array_join("rows.mark", "")}).drop("rows")
    derived = signed.withColumn("spans", arrow_function(block_spans, SPANS)("initials", "marks"))
    whole = derived.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first_row", "initials", "spans"))).alias("blocks"), *(F.sum(name).alias(name) for name in faults))
    planned = whole.withColumn("plan", arrow_function(join_blocks, PLAN)("blocks"))
    return planned.select("conv_id", F.array_join("blocks.initials", "").alias("initials"), *faults, "plan.cost", "plan.audit", "plan.parts")


def repair_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, first_row, place, role, text`` for every turn left.

    A conversation's turns follow ``first_row`` and then ``place``.
    """
    parts = plans.select("conv_id", F.explode("parts").alias("part"))
    turns = arrow_function(repaired_turns, TURNS)("part.before", "part.initials", "part.audit")
    edited = parts.select("conv_id", "part.first_row", F.posexplode(turns).alias("place", "turn"))
    # Inserted turns have no row; a number of their own keeps them from meeting in one task.
    row = F.coalesce(F.col("first_row") + F.col("turn.place"), -1 - F.xxhash64("first_row", "place").bitwiseAND(F.lit(2**62 - 1)))
    own = rows.select("row", F.col("role").alias("own_role"), "text")
    return edited.withColumn("row", row).join(own, "row", "left").select(
        "conv_id", "first_row", "place", F.coalesce("turn.role", "own_role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, hashed in passing."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, kind = None, None, None
        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if sha and conv == current:
                    sha.update(b"\n")
                else:
                    done += [(current, sha.hexdigest())] if sha else []
                    current, sha = conv, hashlib.sha256()
                sha.update(line.encode())
            yield shaped(done, kind)
        if sha:
            yield shaped([(current, sha.hexdigest())], kind)

    def shaped(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch({"conv_id": pa.array([conv for conv, _ in done], kind), "sha256": pa.array([digest for _, digest in done], pa.string())})

    lines = repaired.select("conv_id", "first_row", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "first_row", "place").select("conv_id", "line")
    return ordered.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, known: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair does, for every ``conv_id`` of ``known``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` rows by
    their first fault, and ``illegal`` neighbours that may not follow each other. A conversation
    without rows has zeros, no edits and the digest of an empty text.
    """
    rows = write_table(ordered_rows(turns), "faults")
    plans = write_table(plan_repairs(rows), "repairs")
    numbers = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    digests = text_digests(repair_turns(rows, plans))
    report = known.select(F.col("conv_id").alias("known_id")).distinct()
    for part in (plans, numbers, digests):
        report = report.join(part, F.col("known_id").eqNullSafe(part["conv_id"]), "left").drop("conv_id")
    neighbours = F.greatest(F.length("initials") - 1, F.lit(0))
    illegal = neighbours - F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    zero = lambda value: F.coalesce(value, F.lit(0)).cast("long")
    return report.select(
        F.col("known_id").alias("conv_id"),
        *(zero(F.col(name)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated")),
        zero(illegal).alias("illegal"),
        zero(F.col("cost")).alias("cost"),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
