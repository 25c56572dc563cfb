"""Score texts for toxicity with a sparse logistic regression over hashed word n-grams.

Features are the words of a text, its word pairs and its pairs with one word between, hashed
to a fixed table; each counts once per text. FTRL-proximal learning gives every weight its
own rate and holds most at exactly zero (L1), so the learned model is a short list that every
task can hold, and whole texts are scored where they lie.

The model learns from a bounded sample, at most ``TRAIN_ROWS`` labelled texts drawn by a hash
of their id; everything else covers all rows. Labels other than 0 and 1 are ignored, a
repeated id counts as toxic if any of its labels says so. A null or empty text has no
features and gets the base rate. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.llm.word_hashes import NOT_ALPHANUMERIC, gram_hashes, release_memory, text_slices, word_hashes

TABLE_BITS = 20
#: Distance to the second word of a feature; 0 stands for the word alone.
GAPS = (0, 1, 2)
TRAIN_ROWS, PASSES = 12_000, 4
RATE, RATE_OFFSET, L2 = 3.0, 1.0, 0.1
#: L1 threshold per square root of the toxic texts, as chance gradients grow like that root.
L1 = 0.4
TOXIC_FROM = 0.7


def _features(words: np.ndarray, gap: int) -> np.ndarray:
    """Table positions of the feature that begins at each word."""
    grams = gram_hashes(words, (gap,)) if gap else words
    return ((grams ^ np.uint64(gap * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class FtrlProximal:
    """Online logistic regression with a learning rate per weight and L1 sparsity."""

    def __init__(self, l1: float) -> None:
        self.l1 = l1
        self.z, self.n = np.zeros(1 + 2**TABLE_BITS), np.zeros(1 + 2**TABLE_BITS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.where((np.abs(z) <= self.l1) & (at < 2**TABLE_BITS), 0.0, z - np.sign(z) * self.l1)
        return -shrunk / ((RATE_OFFSET + np.sqrt(self.n[at])) / RATE + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        root = np.sqrt(self.n[at])
        self.n[at] += error**2
        self.z[at] += error - (np.sqrt(self.n[at]) - root) / RATE * weights


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the non-zero weights, learned from ``text, toxic`` in one task.

    The last position of the table is the intercept.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[np.ndarray] = []
        labels: list[int] = []
        for batch in (part for whole in batches for part in text_slices(whole)):
            words, at = word_hashes(batch["text"], breaks=NOT_ALPHANUMERIC)
            found = [np.concatenate([_features(words[start:stop], gap) for gap in GAPS]) for start, stop in zip(at[:-1], at[1:])]
            found = [np.append(np.unique(one), 2**TABLE_BITS).astype(np.int32) for one in found]
            # Views of one large array per slice, which goes back to the system when done.
            texts += np.split(np.concatenate(found), np.cumsum([len(one) for one in found])[:-1])
            labels += batch["toxic"].to_pylist()
        model = FtrlProximal(L1 * max(1, sum(labels)) ** 0.5)
        for turn in range(PASSES):
            for i in np.random.default_rng(turn).permutation(len(texts)):
                model.learn(texts[i], labels[i])
        weights = model.weights(np.arange(1 + 2**TABLE_BITS))
        at = np.flatnonzero(weights)
        del texts, model
        release_memory()
        yield pa.record_batch({"at": pa.array(at, pa.int64()), "weight": pa.array(weights[at], pa.float64())})

    model = labelled.repartition(1).sortWithinPartitions("draw", "text").mapInArrow(learn, "at long, weight double").toPandas()
    return model["at"].to_numpy(), model["weight"].to_numpy()


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``TRAIN_ROWS`` labelled texts, drawn by a hash of the id."""
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.withColumn("draw", F.xxhash64("doc_id", F.lit(1))).orderBy("draw", "doc_id").limit(TRAIN_ROWS)
    # The draw is at most TRAIN_ROWS rows of a few bytes.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.orderBy("draw", "text").limit(TRAIN_ROWS).select("draw", "text", "toxic")


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """A column of scores from 0 to 1 for the column ``text``."""
    at, values = model

    @F.arrow_udf("double")
    def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 + 2**TABLE_BITS)
        table[at] = values
        for texts in parts:
            scores = [_score(part["text"], table) for part in text_slices(pa.record_batch({"text": texts}))]
            yield pa.array(np.concatenate(scores or [np.empty(0)]))

    return scored(docs["text"])


def _score(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    words, first = word_hashes(texts, breaks=NOT_ALPHANUMERIC)
    sums = np.full(len(texts), table[-1])
    for gap in GAPS:
        found = _features(words, gap)
        begins = np.flatnonzero(table[found])
        text = np.searchsorted(first, begins, "right") - 1
        inside = begins + gap < first[text + 1]
        once = np.unique(text[inside] << (TABLE_BITS + 1) | found[begins[inside]])
        np.add.at(sums, once >> (TABLE_BITS + 1), table[once & (2 ** (TABLE_BITS + 1) - 1)])
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, learned from the labels of documents not held out."""
    return docs.withColumn("toxicity", score(docs, fit(training_texts(docs, labels.filter(~held_out())))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
