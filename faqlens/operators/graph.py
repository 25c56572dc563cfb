"""Connected components of an undirected edge list, as iterated DataFrame joins.

Each round, every node takes the smallest label among its own, its neighbours' and that of the
node its label names (pointer jumping), so long chains converge in a logarithmic number of
rounds. Labels are sent to the edges while they are few and shuffled beyond that. A reliable
checkpoint cuts each round's lineage. All work is joins and grouped ``min``
aggregates; no component is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqlens.sources.storage import materialize_narrow, sent_if_small


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node that has an edge; component = smallest node id."""
    ends = F.array(F.struct(F.col(src).alias("a"), F.col(dst).alias("b")), F.struct(F.col(dst).alias("a"), F.col(src).alias("b")))
    both = materialize_narrow(edges.filter(F.col(src) != F.col(dst)).select(F.explode(ends).alias("e")).select("e.*").distinct())
    labels = materialize_narrow(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    changed = True
    while changed:  # labels only ever fall, so this ends
        known = sent_if_small(labels)
        neighbours = both.join(known, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "label")
        jumps = labels.select(F.col("node").alias("of"), F.col("label").alias("via")).join(known, F.col("via") == F.col("node")).select(F.col("of").alias("node"), "label")
        old = labels.select("node", "label", F.col("label").alias("old"))
        lowest = old.unionByName(neighbours.unionByName(jumps), allowMissingColumns=True).groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        labels = materialize_narrow(lowest)
        changed = not labels.filter("label <> old").isEmpty()
        labels = labels.drop("old")
    return labels.withColumnRenamed("label", "component")
