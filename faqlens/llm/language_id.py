"""Tell the language of a text with a small convolutional network over its bytes.

Filters of two, three and four bytes slide over fixed-length windows, each keeps its
strongest response in the window, and a softmax over these gives the language. A text's
windows cover all its bytes and vote together by their mean log-probability.

The network is trained in NumPy on a bounded sample: up to ``WINDOWS_PER_TEXT`` windows of up
to ``TEXTS_PER_LANGUAGE`` labelled texts per language, drawn by a hash of the id. Predictions
cover every text in full. A text that is null or has no letter is ``und`` with score 0. Rows
with a null language or text teach nothing; without any, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faqlens.llm.toxicity import held_out
from faqlens.llm.word_hashes import text_slices, utf8_bytes

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 8
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 1_000, 4
STEPS, BATCH, RATE = 1_500, 64, 0.01
UNKNOWN = "und"
#: Windows that one step of the prediction holds in memory.
ROWS = 2_048


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes as rows of ``WINDOW`` bytes, padded with zeros, and each row's text."""
    data, at = utf8_bytes(texts)
    counts = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = at[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    place = start[:, None] + np.arange(WINDOW)
    inside = place < at[text + 1][:, None]
    return np.where(inside, data[np.where(inside, place, 0)], 0).astype(np.uint8) if len(data) else np.empty((0, WINDOW), np.uint8), text


class ByteNetwork:
    """Byte filters of several widths, max pooling, and a softmax layer."""

    def __init__(self, classes: int) -> None:
        draw = np.random.default_rng(7)
        self.filters = [draw.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = draw.normal(0, 0.3, (len(self.bias), classes)).astype(np.float32)
        self.offset = np.zeros(classes, np.float32)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response per window, and the responses themselves."""
        responses = []
        for tables in self.filters:
            last = WINDOW - len(tables) + 1
            response = tables[0].take(rows[:, :last], axis=0)
            for k in range(1, len(tables)):
                response += tables[k].take(rows[:, k : last + k], axis=0)
            responses.append(response)
        return np.concatenate([r.max(1) for r in responses], 1) + self.bias, responses

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        out = np.maximum(pooled, 0) @ self.dense + self.offset
        out -= out.max(1, keepdims=True)
        return out - np.log(np.exp(out).sum(1, keepdims=True))

    def learn(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss, in the order of ``parameters``."""
        pooled, responses = self.pooled(rows)
        error = np.exp(self.log_probabilities(pooled))
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ self.dense.T) * (pooled > 0)
        grads = []
        for i, response in enumerate(responses):
            best, part = response.argmax(1), back[:, i * FILTERS : (i + 1) * FILTERS]
            grad = np.zeros_like(self.filters[i])
            for k in range(len(grad)):
                np.add.at(grad[k], (rows[np.arange(len(rows))[:, None], best + k], np.arange(FILTERS)[None, :]), part)
            grads.append(grad)
        return [*grads, back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.dense, self.offset]


def train(rows: np.ndarray, labels: np.ndarray, classes: int) -> ByteNetwork:
    """Fit by Adam on random batches that hold every class equally often."""
    network, draw = ByteNetwork(classes), np.random.default_rng(11)
    of_class = [np.flatnonzero(labels == c) for c in range(classes)]
    first, second = ([np.zeros_like(p) for p in network.parameters()] for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = np.array([draw.choice(of_class[c]) for c in draw.integers(0, classes, BATCH)])
        for p, g, m, v in zip(network.parameters(), network.learn(rows[chosen], labels[chosen]), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return network


def training_windows(docs: DataFrame) -> pd.DataFrame:
    """``lang, window`` of a bounded sample of the labelled texts."""
    draw = Window.partitionBy("lang").orderBy("draw", "doc_id")
    ids = docs.filter("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id", F.lit(2)).alias("draw"))
    # Draws are spread evenly, so those below this bound are about three times as many as the sample
    # takes; only these are ranked, however common a language is. The network has an output for
    # each language, so their counts are few.
    share = F.least(F.lit(1.0), 3.0 * TEXTS_PER_LANGUAGE / F.col("count"))
    bounds = ids.groupBy(F.col("lang").alias("of")).count().select("of", ((share - 0.5) * 2.0**64).alias("bound"))
    low = ids.join(F.broadcast(bounds), (F.col("lang") == F.col("of")) & (F.col("draw") <= F.col("bound")))
    chosen = low.withColumn("place", F.row_number().over(draw)).filter(F.col("place") <= TEXTS_PER_LANGUAGE)
    few = chosen.select("doc_id", F.col("lang").alias("of")).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            rows, text = windows(batch["text"])
            counts = np.bincount(text, minlength=len(batch))
            place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            spread = -(-counts[text] // WINDOWS_PER_TEXT)
            keep = np.flatnonzero(place % np.maximum(spread, 1) == 0)
            yield pa.record_batch({"lang": batch["lang"].take(pa.array(text[keep])), "window": pa.array([rows[i].tobytes() for i in keep], pa.binary())})

    # The sample has at most TEXTS_PER_LANGUAGE ids per language.
    texts = docs.join(F.broadcast(few), "doc_id").filter("lang = of").select("lang", "text")
    return texts.mapInArrow(cut, "lang string, window binary").toPandas()


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, learned from ``labelled``."""
    sample = training_windows(labelled.select("doc_id", "text", "lang")).sort_values(["lang", "window"])
    names = sorted(sample["lang"].unique())
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    rows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    network = train(rows, np.searchsorted(names, sample["lang"].to_numpy(str)), len(names))

    @F.arrow_udf("lang string, score double")
    def predicted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            sums = []
            for part in text_slices(pa.record_batch({"text": texts})):
                cut, text = windows(part["text"])
                total = np.zeros((len(part), len(names)))
                for i in range(0, len(cut), ROWS):
                    np.add.at(total, text[i : i + ROWS], network.log_probabilities(network.pooled(cut[i : i + ROWS])[0]))
                sums.append(total / np.maximum(np.bincount(text, minlength=len(part)), 1)[:, None])
            mean = np.exp(np.concatenate(sums)) if sums else np.empty((0, len(names)))
            best = pa.array(names).take(pa.array(mean.argmax(1)))
            yield pa.StructArray.from_arrays([best, pa.array(mean.max(1) / mean.sum(1))], ["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_language", predicted("text"))
        .withColumns({"lang_pred": F.when(lettered, F.col("_language.lang")).otherwise(UNKNOWN), "lang_score": F.when(lettered, F.col("_language.score")).otherwise(0.0)})
        .drop("_language")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents: ``doc_id, held_out, lang_pred, score``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_language(docs.select("doc_id", "text"), docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
