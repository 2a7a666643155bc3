"""Headline queries: the word-score classifier and the nearest-day classifier.

Both read ``headline_days``: per news edition and day, a 0/1 label (the edition's
index rose) and 25 ranked headlines. Documents are keyed (edition, day); training
documents are dated before 2015-09-17 and test documents on or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.functions.text import headline_text, normalize_alnum
from textsignal.operators import headlines as hl
from textsignal.operators import lexicon as lx
from textsignal.operators import metrics
from textsignal.operators import similarity as sim
from textsignal.operators.lsh import nearest_candidates
from textsignal.operators.threads import matching_thread_ids
from textsignal.plans.ingest import split_headlines
from textsignal.session import run_dir, written
from textsignal.sources.tables import read_table

KEY = ["edition", "day"]


def _headlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "headline_days")


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return hl.tokens(_headlines(spark, folder))


def _lexicon(tokens: DataFrame) -> DataFrame:
    return lx.fit_lexicon(hl.train_tokens(tokens))


def _predictions(tokens: DataFrame) -> DataFrame:
    scored = lx.token_scores(hl.test_tokens(tokens), _lexicon(tokens))
    return lx.predict(lx.document_scores(scored, KEY))


def _word_sets(spark: SparkSession, folder: str) -> DataFrame:
    vocab = vocabulary_index(spark, folder)
    return sim.word_sets(hl.tokens(_headlines(spark, folder), once=True), vocab)


def _ranked(df: DataFrame, order: list, k: int, value: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "word", value)


# ---------------------------------------------------------------- text preparation


def combine_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row's slots joined into one text (top1 twice, NULL slots skipped)."""
    rows = _headlines(spark, folder).dropDuplicates()
    return rows.select("edition", "date", headline_text().alias("text"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Joined text lowercased, each character outside a-z/0-9 turned into a space."""
    rows = _headlines(spark, folder).dropDuplicates()
    return rows.select("edition", "date", normalize_alnum(headline_text()).alias("norm"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of every valid headline document."""
    return _tokens(spark, folder).select(*KEY, F.col("row_label").alias("label"), "word")


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid documents with their side: train before 2015-09-17, test on or after."""
    return hl.documents(_headlines(spark, folder)).select(*KEY, "label", "side")


def headline_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows that the headline jobs reject, as given, with the reason."""
    return split_headlines(_headlines(spark, folder))[1]


# ---------------------------------------------------------------- word-score lexicon


def word_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training occurrences per word on up and down days, and the total."""
    return lx.word_class_counts(hl.train_tokens(_tokens(spark, folder)))


def frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Training words with a total above 100: the lexicon's vocabulary."""
    return lx.frequent_words(lx.word_class_counts(hl.train_tokens(_tokens(spark, folder))))


def class_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Up and down counts as percentages of the class totals over the frequent words."""
    freq = lx.frequent_words(lx.word_class_counts(hl.train_tokens(_tokens(spark, folder))))
    return lx.class_shares(freq).select("word", "up_share", "down_share")


def word_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted lexicon: total, clipped shares and clipped log-ratio score per word."""
    return _lexicon(_tokens(spark, folder)).select("word", "total", "pos", "neg", "score")


def token_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every test word occurrence with its lexicon score (0 for unknown words)."""
    tokens = _tokens(spark, folder)
    scored = lx.token_scores(hl.test_tokens(tokens), _lexicon(tokens))
    return scored.select(*KEY, "label", "word", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Summed word scores and occurrence counts per test document."""
    tokens = _tokens(spark, folder)
    scored = lx.token_scores(hl.test_tokens(tokens), _lexicon(tokens))
    return lx.document_scores(scored, KEY).select(*KEY, "label", "words", "score")


def lexicon_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Up/down prediction per scored test document and whether it is right."""
    return _predictions(_tokens(spark, folder)).select(*KEY, "label", "prediction", "correct")


def lexicon_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the word-score classifier with the number of scored test documents."""
    return metrics.accuracy(_predictions(_tokens(spark, folder)))


def edition_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Word-score accuracy per news edition (one lexicon over all editions)."""
    preds = _predictions(_tokens(spark, folder))
    return preds.groupBy("edition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("up_days"),
        F.count_if(F.col("correct")).alias("correct"),
        (F.count_if(F.col("correct")) / F.count(F.lit(1))).alias("accuracy"),
    )


def top_frequent_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent lexicon words, ties by word."""
    lexicon = _lexicon(_tokens(spark, folder))
    return _ranked(lexicon, [F.desc("total"), F.asc("word")], k, "total")


def top_positive_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k highest-scoring lexicon words, ties by word."""
    lexicon = _lexicon(_tokens(spark, folder))
    return _ranked(lexicon, [F.desc_nulls_last("score"), F.asc("word")], k, "score")


def top_negative_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k lowest-scoring lexicon words, ties by word."""
    lexicon = _lexicon(_tokens(spark, folder))
    return _ranked(lexicon, [F.asc_nulls_last("score"), F.asc("word")], k, "score")


# ---------------------------------------------------------------- nearest day


def class_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Words used at least 50 times on up days in training documents."""
    return sim.class_vocabulary(hl.train_tokens(_tokens(spark, folder)))


def vocabulary_index(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-day vocabulary numbered from 1 in byte order."""
    vocab = sim.class_vocabulary(hl.train_tokens(_tokens(spark, folder)))
    return sim.vocabulary_index(vocab)


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the lexicon vocabulary, the nearest-day vocabulary and the matching threads."""
    tokens = _tokens(spark, folder)
    train = hl.train_tokens(tokens)
    lexicon_words = lx.frequent_words(lx.word_class_counts(train))
    vocab_count = sim.class_vocabulary(train).select(F.count(F.lit(1))).scalar()
    threads = matching_thread_ids(read_table(spark, folder, "forum_posts"))
    thread_count = threads.select(F.count(F.lit(1))).scalar()
    return lexicon_words.agg(F.count(F.lit(1)).alias("lexicon_words")).select(
        "lexicon_words",
        vocab_count.alias("vocabulary_words"),
        thread_count.alias("matching_threads"),
    )


def word_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ascending set of vocabulary word ids."""
    return _word_sets(spark, folder).select(*KEY, "label", "side", "ids")


def jaccard_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of every (test, training) pair of non-empty word sets."""
    sets = _word_sets(spark, folder)
    return sim.jaccard_pairs(sets).select(
        *KEY, "train_edition", "train_day", "jaccard"
    )


def jaccard_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Per test document, every training document at its highest Jaccard."""
    sets = _word_sets(spark, folder)
    return sim.nearest(sets).select(
        *KEY, "train_edition", "train_day", "jaccard"
    )


def jaccard_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-day predictions, one row per tied pair."""
    sets = _word_sets(spark, folder)
    return sim.predictions(sim.nearest(sets))


def jaccard_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-day accuracy per tied pair, with pair and test-document counts."""
    sets = _word_sets(spark, folder)
    return sim.pair_accuracy(sim.predictions(sim.nearest(sets)))


def jaccard_first_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-day prediction with one neighbour: the earliest tied training document."""
    sets = _word_sets(spark, folder)
    return sim.nearest_first(sets)


# ---------------------------------------------------------------- whole jobs


def run_word_score_job(spark: SparkSession, headlines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Quarantine bad rows, fit and write the lexicon, write test predictions and accuracy.

    Tables written below ``out``: quarantine, lexicon (word, up, down, total,
    score), predictions and accuracy. The written lexicon is read back to score
    the test documents, so its training aggregation runs once.
    """
    _, rejected = split_headlines(headlines)
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    tokens = hl.tokens(headlines)
    lexicon = _lexicon(tokens).select("word", "up", "down", "total", "score")
    lexicon.write.mode("errorifexists").parquet(f"{out}/lexicon")
    lexicon = spark.read.parquet(f"{out}/lexicon")
    scored = lx.token_scores(hl.test_tokens(tokens), lexicon)
    preds = lx.predict(lx.document_scores(scored, KEY)).select(
        *KEY, "label", "score", "prediction"
    )
    preds.write.mode("errorifexists").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    metrics.accuracy(preds).write.mode("errorifexists").parquet(f"{out}/accuracy")
    return {
        "predictions": preds,
        "lexicon": lexicon,
        "accuracy": spark.read.parquet(f"{out}/accuracy"),
        "quarantine": spark.read.parquet(f"{out}/quarantine"),
    }


def headline_word_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole word-score job; returns the test predictions it wrote."""
    out = run_dir(spark, "headline_word_score")
    return run_word_score_job(spark, _headlines(spark, folder), out)["predictions"]


def run_nearest_day_job(spark: SparkSession, headlines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the indexed vocabulary, the nearest-day predictions and their accuracy below ``out``."""
    tokens = hl.tokens(headlines)
    vocab = sim.vocabulary_index(sim.class_vocabulary(hl.train_tokens(tokens)))
    vocab.write.mode("errorifexists").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    pairs = sim.nearest(sim.word_sets(hl.tokens(headlines, once=True), vocab))
    preds = pairs.select(
        *KEY,
        "train_edition",
        "train_day",
        "jaccard",
        F.col("train_label").alias("prediction"),
        "label",
    )
    preds.write.mode("errorifexists").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    accuracy = sim.pair_accuracy(
        preds.withColumn("correct", F.col("prediction") == F.col("label"))
    ).select("pairs", "correct", "accuracy")
    accuracy.write.mode("errorifexists").parquet(f"{out}/accuracy")
    return {
        "predictions": preds,
        "vocabulary": vocab,
        "accuracy": spark.read.parquet(f"{out}/accuracy"),
    }


def headline_nearest_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole nearest-day job; returns the nearest pairs with prediction and label."""
    out = run_dir(spark, "headline_nearest_day")
    return run_nearest_day_job(spark, _headlines(spark, folder), out)["predictions"]


def jaccard_lsh(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate nearest training document per test document by MinHash LSH."""
    return nearest_candidates(written(_word_sets(spark, folder), "word_sets"))
