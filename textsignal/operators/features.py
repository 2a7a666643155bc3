"""Term features of documents: tokens, stop words, vocabulary and count vectors.

The vocabulary is computed with DataFrame aggregates over training documents only:
terms found in at least ``min_df`` documents, capped at ``vocab_size`` terms by
training occurrences. It then seeds an MLlib ``CountVectorizerModel``, so the whole
chain (RegexTokenizer, StopWordsRemover, CountVectorizerModel, VectorAssembler) is one reusable,
savable ``PipelineModel``. Documents of many rows need not be joined into one text for it:
``document_vectors`` builds the same vectors from their term counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsignal.functions.text import ENGLISH_STOP_WORDS, word_tokens
from textsignal.operators.indexing import dense_index
from textsignal.session import written

MIN_DF = 2
VOCAB_SIZE = 262_144


def filtered_tokens(text) -> F.Column:
    """Lowercased word tokens of ``text`` without the English stop words, order kept."""
    stop = F.array(*[F.lit(w) for w in ENGLISH_STOP_WORDS])
    return F.filter(word_tokens(text), lambda t: ~F.array_contains(stop, t))


def bigrams(tokens) -> F.Column:
    """Adjacent token pairs written 'first second', in order."""
    pairs = F.arrays_zip(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.lit(1 << 30)))
    return F.transform(pairs, lambda p: F.concat_ws(" ", p["0"], p["1"]))


def document_terms(docs: DataFrame, key: Sequence[str], text: str = "comment") -> DataFrame:
    """One row per document and term: (key..., term, n) with n its occurrences.

    A document may consist of several rows.
    """
    # Exploding first lets the stop-word test compile to a hash-set lookup per token.
    exploded = docs.select(*key, F.explode(word_tokens(F.col(text))).alias("term"))
    exploded = exploded.where(~F.col("term").isin(*ENGLISH_STOP_WORDS))
    return exploded.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))


def row_bigrams(
    rows: DataFrame, key: Sequence[str], time: str, tie: str, text: str = "comment"
) -> DataFrame:
    """Bigram counts per document from its text rows, as if the rows were joined with spaces.

    Rows follow each other by ``time`` and then ``tie``. A document is cut into minutes, each
    ordered by its own task. Bigrams lie inside a row, across two rows of a minute, or across two
    minutes; for the last kind only the first and last token of each minute are compared.
    """
    minute = [*key, "_minute"]
    tokens = rows.select(
        *key,
        F.floor(F.unix_seconds(time) / 60).alias("_minute"),
        F.struct(time, tie).alias("_at"),
        filtered_tokens(F.col(text)).alias("t"),
    ).where(F.size("t") > 0)
    first, last = F.col("t")[0], F.element_at("t", -1)

    in_minute = Window.partitionBy(*minute).orderBy("_at")
    joined = tokens.withColumn("_before", F.lag(last).over(in_minute))
    across_rows = F.when(F.col("_before").isNotNull(), F.concat_ws(" ", "_before", first))
    inside = joined.select(*key, F.explode(F.array_append(bigrams(F.col("t")), across_rows)).alias("term"))

    edges = tokens.groupBy(*minute).agg(
        F.min_by(first, "_at").alias("first"), F.max_by(last, "_at").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy(*key).orderBy("_minute"))
    across_minutes = edges.withColumn("_before", before).where(F.col("_before").isNotNull())
    between = across_minutes.select(*key, F.concat_ws(" ", "_before", "first").alias("term"))

    grams = inside.where(F.col("term").isNotNull()).unionByName(between)
    return grams.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(train_terms: DataFrame, min_df: int = MIN_DF, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Terms in at least ``min_df`` training documents: (term, df, tf).

    When more than ``vocab_size`` terms qualify, only the ``vocab_size`` with the most
    occurrences stay, ties at the cut broken by term.
    """
    stats = train_terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("n").alias("tf")
    )
    eligible = written(stats.where(F.col("df") >= min_df), "vocabulary")
    if eligible.count() <= vocab_size:
        return eligible
    best_first = eligible.withColumn("_order", F.struct(-F.col("tf"), "term"))
    return dense_index(best_first, "_order", "_place").where(F.col("_place") <= vocab_size).drop("_order", "_place")


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary as a list for a CountVectorizerModel.

    Ordered by occurrences, then term, so vector positions are reproducible.
    """
    return [r["term"] for r in vocab.orderBy(F.desc("tf"), "term").select("term").collect()]


def feature_chain(terms: list[str], text: str = "comment") -> PipelineModel:
    """The fitted chain: tokenise, drop stop words, count, assemble."""
    return PipelineModel(
        stages=[
            RegexTokenizer(inputCol=text, outputCol="tokens", pattern="\\W+", toLowercase=True),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="counts"),
            VectorAssembler(inputCols=["counts"], outputCol="features"),
        ]
    )


def fit_feature_chain(train_docs: DataFrame, key: Sequence[str], text: str = "comment") -> PipelineModel:
    """Fit the feature chain's vocabulary on training documents only."""
    return feature_chain(vocabulary_terms(vocabulary(document_terms(train_docs, key, text))), text)


def document_vectors(
    docs: DataFrame, counts: DataFrame, terms: list[str], key: Sequence[str]
) -> DataFrame:
    """``docs`` with the sparse vector ``counts`` that the feature chain would give their texts.

    ``counts`` has one row per document and term (key..., term, n), and ``terms`` is the chain's
    vocabulary. ``terms`` and ``tokens`` are the distinct vocabulary terms of a document and their
    occurrences; a document without any has an empty vector. The texts themselves are not needed,
    and no row outgrows the vocabulary.
    """
    size = len(terms)

    @F.udf(VectorUDT())
    def sparse(places, counts):
        return Vectors.sparse(size, places or [], counts or [])

    places = docs.sparkSession.createDataFrame(
        pa.table({"term": pa.array(terms, pa.string()), "at": pa.array(range(size), pa.int32())})
    )
    found = counts.join(places, "term").groupBy(*key).agg(
        F.count(F.lit(1)).alias("terms"),
        F.sum("n").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("at", F.col("n").cast("double").alias("n")))).alias("_entries"),
    )
    return docs.join(found, list(key), "left").select(
        *docs.columns,
        F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        sparse("_entries.at", "_entries.n").alias("counts"),
    )


def new_document_vectors(
    rows: DataFrame, chain: PipelineModel, key: Sequence[str]
) -> DataFrame:
    """Vectors of new documents by a saved feature chain, which is not fitted again.

    ``rows`` holds the texts, one or more rows per document. The chain's own stages tokenise each
    row, and the counts are summed per document.
    """
    tokenizer, stop_words, counter, _ = chain.stages
    words = stop_words.transform(tokenizer.transform(rows)).select(*key, F.explode("words").alias("term"))
    counts = words.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))
    return document_vectors(rows.select(*key).distinct(), counts, counter.vocabulary, key)
