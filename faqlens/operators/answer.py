"""Answering: best match, top-k, response lookup and the bot's explanation.

Answers depend only on a message's normalised text, so each distinct ``query_norm`` is
scored once and the result is joined back to the messages. That collapses repeated
texts (a kiosk account sending one menu of questions, client retries) before the
expensive step; the join back is a plain equi-join that adaptive execution splits when
one text is hot. Responses, which can be long, are attached only to the winning rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.operators.index import FaqIndex, prepare_queries, query_features
from faqlens.operators.scoring import ScoreSpec, score

REASON_PREFIX = "(선택된 이유: '"  # the bot's explanation line, as it prints it
REASON_MIDDLE = "' 질문과의 유사도 "
REASON_SUFFIX = ")"


def match_texts(index: FaqIndex, texts: DataFrame, spec: ScoreSpec = ScoreSpec(), *, text_col: str = "text", corpus_rows=None) -> DataFrame:
    """Score each distinct non-null raw text: ``text, query_norm, <id>, similarity, rank``.

    The distinct runs first, so lower-casing, the rule chain, hashing and scoring happen
    once per distinct text and in parallel after the shuffle.
    """
    uniq = texts.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull()).distinct()
    uniq = uniq.repartition(cpu_partitions(uniq))
    prepared = prepare_queries(uniq, "text", index.rules).drop("query_lower")
    return score(index, query_features(index, prepared), ["text", "query_norm"], spec, corpus_rows=corpus_rows)


def cpu_partitions(df: DataFrame) -> int:
    """Partitions for CPU-heavy per-row work: at least two per core.

    Adaptive execution sizes shuffle partitions by bytes, which merges a few megabytes
    of distinct texts into a handful of tasks although each text costs a regex chain,
    hashing and a corpus-wide scoring pass. An explicit count keeps every core busy;
    it is never fewer than the configured shuffle partitions, so large inputs keep
    their usual split.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * spark.sparkContext.defaultParallelism, shuffle)


def message_matches(index: FaqIndex, messages: DataFrame, spec: ScoreSpec = ScoreSpec(), *, id_col: str = "msg_id", text_col: str = "text", carry: tuple[str, ...] = (), corpus_rows=None, how: str = "inner") -> DataFrame:
    """``id, *carry, query_norm, <corpus id>, similarity, rank`` for every selected pair of each message.

    A left join (``how``) keeps messages without any."""
    matches = match_texts(index, messages, spec, text_col=text_col, corpus_rows=corpus_rows)
    return (
        messages.select(id_col, *carry, F.col(text_col).alias("text"))
        .join(matches, "text", how)
        .drop("text")
    )


def attach_texts(index: FaqIndex, df: DataFrame) -> DataFrame:
    """Add ``matched_question`` and ``response`` of ``df``'s corpus id (left join)."""
    texts = index.texts().withColumnRenamed("question_norm", "matched_question")
    return df.join(texts, index.id_col, "left")


def answer_messages(
    index: FaqIndex,
    messages: DataFrame,
    spec: ScoreSpec = ScoreSpec(),
    *,
    id_col: str = "msg_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
    corpus_rows=None,
) -> DataFrame:
    """One answer per message: ``id, *carry, query_norm, <corpus id>, matched_question, response, similarity``.

    Messages whose text is null, or that have no eligible candidate, keep their row with
    null answer fields (``query_norm`` is still filled when the text is not null).
    """
    cid = index.id_col
    best = match_texts(index, messages, spec, text_col=text_col, corpus_rows=corpus_rows).filter(F.col("rank") == 1).drop("rank")
    msgs = messages.select(id_col, *carry, F.col(text_col).alias("text"))
    out = msgs.join(best, "text", "left")
    if spec.word_candidates or corpus_rows is not None:
        # a text without any eligible candidate still has a normalised form
        out = out.withColumn(
            "query_norm",
            F.when(F.col("text").isNotNull() & F.col("query_norm").isNull(), _norm_expr(index)).otherwise(F.col("query_norm")),
        )
    out = attach_texts(index, out)
    return out.select(id_col, *carry, "query_norm", cid, "matched_question", "response", "similarity")


def _norm_expr(index: FaqIndex) -> F.Column:
    return text.normalise(text.fold_case(F.col("text")), index.rules)


def explain(matched_question: F.Column, similarity: F.Column) -> F.Column:
    """The bot's reason line: matched normalised question and the similarity as a double."""
    return F.concat(
        F.lit(REASON_PREFIX), matched_question, F.lit(REASON_MIDDLE), similarity.cast("string"), F.lit(REASON_SUFFIX)
    )
