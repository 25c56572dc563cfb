"""Mix documents so that each source's words meet a budget.

Sources weigh 1, 2, 3, 1, ... in code point order, null last, and share the corpus's words in
that proportion. No source gives more than ``MOST_COPIES`` times its own words; what it can't
give is shared among the others by weight.

A source first gives as many whole copies of itself as fit. The rest of its budget is a
subset-sum over document lengths: documents are counted by exact length, every length gives
its share, the longest lengths that still fit are added, and bounded-knapsack dynamic
programming closes the last gap to the word if the lengths allow. Which documents of a length
are taken again is drawn by a seeded hash of their id, so reruns agree.

A null text has no words and is never taken; ids may be null or repeated, and repeated rows
count as documents of their own. Only ``doc_id``, ``text`` and ``source`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faqlens.sources.storage import materialize

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 17
#: Words that dynamic programming may still have to place, beyond the longest document.
GAP = 1 << 16
#: Slices of the draw, so that documents of one source and length never meet in one task.
SLICES = 1024


def source_key(source: Column) -> Column:
    """A join key that keeps null apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``key, source_size, target`` per source, from ``key, size`` per document.

    Sources are capped in ascending order of the share at which each reaches its limit; the
    first one that the remaining share doesn't exhaust settles that share for all others.
    """
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")))
    most = F.col("source_size") * MOST_COPIES
    every = Window.partitionBy()
    full_at = most / F.col("weight")
    below = Window.orderBy(full_at, "key").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy(full_at, "key").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(below), F.lit(0))
    shares = weighed.withColumn("share", left / F.sum("weight").over(above))
    first = F.min(F.when(F.col("share") * F.col("weight") <= most, F.struct(full_at.alias("full_at"), "key", "share"))).over(every)
    return shares.withColumn("settled", first["share"]).select("key", "source_size", F.least(most.cast("double"), F.col("settled") * F.col("weight")).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``.

    The sum never exceeds the budget, and falls short only if no choice within reach of the
    last step meets it.
    """
    order = np.argsort(-lengths)
    lengths, counts = lengths[order], counts[order]
    total = int((lengths * counts).sum())
    if budget >= total:
        taken = counts.copy()
    else:
        taken = np.array([int(c) * budget // total for c in counts], np.int64)
        rest = budget - int((lengths * taken).sum())
        for i, length in enumerate(lengths):
            more = min(int(counts[i] - taken[i]), max(0, rest - GAP) // int(length))
            taken[i] += more
            rest -= more * int(length)
        taken += _close_gap(lengths, counts - taken, rest)
    out = np.empty_like(taken)
    out[order] = taken
    return out


def _close_gap(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """Bounded knapsack over sums up to ``gap``; returns the choice with the largest sum."""
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    last = np.full(gap + 1, -1, np.int32)
    bundles: list[tuple[int, int]] = []
    for i, length in enumerate(lengths):
        left, size = min(int(counts[i]), gap // int(length)), 1
        while left and not reached[gap]:
            size = min(size, left)
            step = size * int(length)
            new = np.flatnonzero(reached[: gap + 1 - step] & ~reached[step:]) + step
            reached[new], last[new] = True, len(bundles)
            bundles.append((i, size))
            left, size = left - size, size * 2
    chosen, at = np.zeros(len(lengths), np.int64), int(np.flatnonzero(reached)[-1])
    while at:
        i, size = bundles[last[at]]
        chosen[i] += size
        at -= size * int(lengths[i])
    return chosen


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` reduced to ``doc_id, size, source_size, target, copies, taken``, one row each."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    drawn = F.xxhash64("doc_id", F.lit(SEED))
    sizes = materialize(docs.select("doc_id", source_key(F.col("source")).alias("key"), words.alias("size"), drawn.alias("draw")))
    targets = materialize(source_targets(sizes))
    slices = sizes.filter("size > 0").groupBy("key", "size", F.pmod("draw", F.lit(SLICES)).alias("slice")).count()
    lengths = slices.groupBy("key", "size").agg(F.sum("count").alias("count")).join(targets, "key")

    def choose(histogram: pd.DataFrame) -> pd.DataFrame:
        target, own = float(histogram["target"].iloc[0]), int(histogram["source_size"].iloc[0])
        whole = min(MOST_COPIES, int(target // own))
        budget = 0 if whole == MOST_COPIES else min(own, round(target - whole * own))
        histogram = histogram.sort_values("size")
        extra = fit_budget(histogram["size"].to_numpy(), histogram["count"].to_numpy(), budget)
        return histogram[["key", "size"]].assign(whole=whole, extra=extra)

    choice = lengths.groupBy("key").applyInPandas(choose, "key string, size long, whole long, extra long")
    before = Window.partitionBy("key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    room = slices.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).join(choice, ["key", "size"])
    own = sizes.withColumn("slice", F.pmod("draw", F.lit(SLICES))).join(
        room.select("key", "size", "slice", "whole", (F.col("extra") - F.col("before")).alias("room")), ["key", "size", "slice"], "left"
    )
    place = F.row_number().over(Window.partitionBy("key", "size", "slice").orderBy("draw", "doc_id"))
    copies = F.coalesce(F.col("whole") + (place <= F.col("room")).cast("long"), F.lit(0))
    return own.withColumn("copies", copies).join(targets, "key").select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: ``doc_id, size, source_size, target, taken``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
