"""Retrieval jobs over the bot's tables: each takes a session and the folder of tables.

These are the units a data team schedules: normalisation and feature reports, the
index, scoring, matching and answering. Every job reads its inputs with declared
schemas and returns a DataFrame; nothing is collected except the small rule table
and the fitted IDF arrays, both bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.functions.rules import RuleSet, load_rules
from faqlens.operators import answer as ans
from faqlens.operators import features
from faqlens.operators.index import FaqIndex, build_index, normalised_corpus, query_features, query_postings
from faqlens.operators.index import prepare_queries as prep_queries
from faqlens.operators.scoring import ScoreSpec, scored_pairs
from faqlens.sources.tables import distinct_messages, read_table

WIDE_BUCKETS = 262_144


def rules_of(spark: SparkSession, data_dir: str, order: str = "priority") -> RuleSet:
    return load_rules(read_table(spark, data_dir, "suffix_rules"), order)


def corpus_index(spark: SparkSession, data_dir: str, **kw) -> FaqIndex:
    order = kw.pop("order", "priority")
    return build_index(
        read_table(spark, data_dir, "qa_pairs"),
        rules_of(spark, data_dir, order),
        extra_cols=kw.pop("extra_cols", ()),
        **kw,
    )


def messages(spark: SparkSession, data_dir: str, cols=("msg_id", "text")) -> DataFrame:
    return distinct_messages(read_table(spark, data_dir, "chat_messages"), list(cols))


# ------------------------------------------------------------------ normalisation


def normalize_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus question with its normalised form (particles, then endings)."""
    rules = rules_of(spark, data_dir)
    qa = read_table(spark, data_dir, "qa_pairs").select("qa_id", "question")
    return normalised_corpus(qa, rules).select("qa_id", "question", "question_norm")


def strip_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the particle stage applied to each stored question."""
    rules = rules_of(spark, data_dir)
    qa = read_table(spark, data_dir, "qa_pairs")
    return qa.select("qa_id", text.strip_particles(F.col("question"), rules).alias("question_stripped"))


def stem_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the verb-ending stage applied to each stored question."""
    rules = rules_of(spark, data_dir)
    qa = read_table(spark, data_dir, "qa_pairs")
    return qa.select("qa_id", text.stem_endings(F.col("question"), rules).alias("question_stemmed"))


def prepare_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message lower-cased and normalised into a query."""
    rules = rules_of(spark, data_dir)
    return prep_queries(messages(spark, data_dir), "text", rules).select("msg_id", "text", "query_lower", "query_norm")


def _indexed_norm(spark, data_dir) -> DataFrame:
    rules = rules_of(spark, data_dir)
    qa = read_table(spark, data_dir, "qa_pairs").filter(F.col("question").isNotNull())
    return normalised_corpus(qa, rules)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each indexed question, empty tokens kept."""
    return _indexed_norm(spark, data_dir).select("qa_id", text.word_tokens(F.col("question_norm")).alias("words"))


def char_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point tokens of each indexed question after deleting plain spaces."""
    return _indexed_norm(spark, data_dir).select("qa_id", text.char_tokens(F.col("question_norm")).alias("chars"))


# ------------------------------------------------------------------ features


def word_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).word_tf()


def char_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).char_tf()


def word_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).word_idf


def char_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).char_idf


def tfidf_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).postings()


def join_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word- and character-channel summaries side by side, keyed by qa_id.

    Each channel is summarised on its own and the two are joined on the row key, so
    repeated question texts never multiply rows.
    """
    index = corpus_index(spark, data_dir)
    word = features.weight_rows(index.word_tf(), index.word_idf, ["qa_id"]).groupBy("qa_id").agg(
        F.count(F.lit(1)).cast("int").alias("word_nnz"), F.sum(F.col("weight") ** 2).alias("word_sq")
    )
    char = features.weight_rows(index.char_tf(), index.char_idf, ["qa_id"]).groupBy("qa_id").agg(
        F.count(F.lit(1)).cast("int").alias("char_nnz"), F.sum(F.col("weight") ** 2).alias("char_sq")
    )
    return (
        index.rows.select("qa_id", "question_norm")
        .join(word, "qa_id", "left")
        .join(char, "qa_id", "left")
        .select(
            "qa_id",
            "question_norm",
            F.coalesce("word_nnz", F.lit(0)).alias("word_nnz"),
            F.coalesce("char_nnz", F.lit(0)).alias("char_nnz"),
            F.coalesce("word_sq", F.lit(0.0)).alias("word_sq"),
            F.coalesce("char_sq", F.lit(0.0)).alias("char_sq"),
        )
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse vector per indexed row, words first, as (index, value) pairs."""
    return corpus_index(spark, data_dir).vectors()


def build_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built index, one row per indexed question: normalised text, nnz and norm."""
    index = corpus_index(spark, data_dir)
    nnz, norm = features.vector_stats(F.col("features"))
    return index.vectors().join(index.rows.select("qa_id", "question_norm"), "qa_id").select(
        "qa_id", "question_norm", nnz.alias("nnz"), norm.alias("norm")
    )


def _distinct_query_counts(spark, data_dir, index: FaqIndex) -> DataFrame:
    prepared = prep_queries(messages(spark, data_dir).filter(F.col("text").isNotNull()), "text", index.rules)
    return query_features(index, prepared)


def featurize_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's weighted features, using the corpus's fitted IDF."""
    index = corpus_index(spark, data_dir)
    counted = _distinct_query_counts(spark, data_dir, index)
    return query_postings(index, counted, ["msg_id"])


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean norm and non-zero count of every corpus and query vector."""
    index = corpus_index(spark, data_dir)
    corpus = index.postings().groupBy("qa_id").agg(
        F.count(F.lit(1)).alias("nnz"), F.sum(F.col("weight") ** 2).alias("sq")
    )
    corpus = index.rows.select(F.col("qa_id").alias("id")).join(corpus.withColumnRenamed("qa_id", "id"), "id", "left")
    counted = _distinct_query_counts(spark, data_dir, index)
    query = query_postings(index, counted, ["msg_id"]).groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("nnz"), F.sum(F.col("weight") ** 2).alias("sq")
    )
    query = counted.select(F.col("msg_id").alias("id")).join(query.withColumnRenamed("msg_id", "id"), "id", "left")

    def shape(df, side):
        return df.select(
            F.lit(side).alias("side"),
            "id",
            F.coalesce("nnz", F.lit(0)).cast("int").alias("nnz"),
            F.sqrt(F.coalesce("sq", F.lit(0.0))).alias("norm"),
        )

    return shape(corpus, "corpus").unionByName(shape(query, "query"))


# ------------------------------------------------------------------ scoring and answers


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (message, corpus row) pair with a positive cosine."""
    index = corpus_index(spark, data_dir)
    prepared = messages(spark, data_dir)
    pairs = ans.message_matches(index, prepared, ScoreSpec(mode="positive"))
    return pairs.select("msg_id", "qa_id", "similarity")


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    index = corpus_index(spark, data_dir)
    prepared = messages(spark, data_dir)
    return ans.message_matches(index, prepared).select("msg_id", "qa_id", "similarity")


def top_k_matches(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    index = corpus_index(spark, data_dir)
    prepared = messages(spark, data_dir)
    pairs = ans.message_matches(index, prepared, ScoreSpec(k=k))
    return pairs.select("msg_id", "rank", "qa_id", "similarity")


def lookup_response(spark: SparkSession, data_dir: str) -> DataFrame:
    index = corpus_index(spark, data_dir)
    prepared = messages(spark, data_dir)
    best = ans.message_matches(index, prepared).select("msg_id", "qa_id")
    return ans.attach_texts(index, best).select("msg_id", "qa_id", "matched_question", "response")


def explain_match(spark: SparkSession, data_dir: str) -> DataFrame:
    index = corpus_index(spark, data_dir)
    prepared = messages(spark, data_dir)
    best = ans.message_matches(index, prepared).select("msg_id", "qa_id", "similarity")
    return ans.attach_texts(index, best).select(
        "msg_id", "qa_id", "response", ans.explain(F.col("matched_question"), F.col("similarity")).alias("reason")
    )


def _answers(spark, data_dir, spec: ScoreSpec = ScoreSpec(), **index_kw) -> DataFrame:
    index = corpus_index(spark, data_dir, **index_kw)
    prepared = messages(spark, data_dir)
    return ans.answer_messages(index, prepared, spec)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every distinct message answered with its best corpus match."""
    return _answers(spark, data_dir)


def answer_questions_folded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """As answer_questions, with corpus questions lower-cased before normalising."""
    return _answers(spark, data_dir, fold_corpus_case=True)


def answer_questions_wide_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """As answer_questions, with 262,144 buckets per channel."""
    return _answers(spark, data_dir, n_buckets=WIDE_BUCKETS)


def answer_questions_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only corpus rows sharing a weighted word feature; null answer without candidates."""
    out = _answers(spark, data_dir, ScoreSpec(word_candidates=True))
    return out.filter(F.col("query_norm").isNotNull()).select(
        "msg_id", "qa_id", "matched_question", "response", "similarity"
    )


def scoring_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of all pairs of a distinct message text and a corpus row exact answering has to score.

    One row for the single best match and one for the three best; ``share`` tells when the
    block bounds stop paying and the corpus needs another layout.
    """
    index = corpus_index(spark, data_dir)
    texts = messages(spark, data_dir).select("text").filter("text is not null").distinct()
    queries = query_features(index, prep_queries(texts.repartition(ans.cpu_partitions(texts)), "text", index.rules))
    return scored_pairs(index, queries, (1, 3)).withColumn("share", F.col("n_scored") / F.col("n_pairs"))
