"""The word-score lexicon: per-class word counts, clipped shares and clipped log ratios.

For a word w with n1(w) occurrences in up-day documents and n0(w) in down-day
documents, the vocabulary V keeps words with n1 + n0 above a threshold; the class
share p_c(w) = 100 n_c(w) / sum over V of n_c is clipped to [1e-7, 100], and the
score ln p1 - ln p0 is clipped to [-0.5, 0.5]. A document's score is the sum of its
word scores (0 for words outside V); a positive sum predicts an up day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.functions.numeric import clip, log_ratio, share
from textsignal.session import written

SHARE_BOUNDS = (1e-7, 100.0)
SCORE_BOUNDS = (-0.5, 0.5)
# Sums of clipped scores can cancel to tiny non-zero values; a score must exceed this to count as up.
POSITIVE_EPSILON = 1e-9


def word_class_counts(tokens: DataFrame, label: str = "label") -> DataFrame:
    """Occurrences per word on up days (label 1) and down days (label 0), and their total.

    One conditional aggregate, partially aggregated on the map side, so hot words
    shrink to one row per task before the shuffle.
    """
    counts = tokens.groupBy("word").agg(
        F.count_if(F.col(label) == 1).alias("up"),
        F.count_if(F.col(label) == 0).alias("down"),
    )
    return counts.withColumn("total", F.col("up") + F.col("down"))


def frequent_words(counts: DataFrame, above: int = 100) -> DataFrame:
    """Words whose total is strictly above ``above``."""
    return counts.where(F.col("total") > above)


def class_shares(frequent: DataFrame) -> DataFrame:
    """Each word's up and down counts as a percentage of its class total over ``frequent``.

    The counts are written first, and the class totals are taken from them, so the words behind
    them are not counted again. A share is NULL when its class total is 0.
    """
    counts = written(frequent, "word_counts")
    up_total = counts.select(F.sum("up")).scalar()
    down_total = counts.select(F.sum("down")).scalar()
    return counts.select(
        "word",
        "up",
        "down",
        "total",
        share(F.col("up"), up_total).alias("up_share"),
        share(F.col("down"), down_total).alias("down_share"),
    )


def word_scores(frequent: DataFrame) -> DataFrame:
    """The lexicon: word, up, down, total, pos, neg, score (NULL shares give NULL scores)."""
    shares = class_shares(frequent)
    pos = clip(F.col("up_share"), *SHARE_BOUNDS)
    neg = clip(F.col("down_share"), *SHARE_BOUNDS)
    return shares.select(
        "word",
        "up",
        "down",
        "total",
        pos.alias("pos"),
        neg.alias("neg"),
        clip(log_ratio(pos, neg), *SCORE_BOUNDS).alias("score"),
    )


def fit_lexicon(train_tokens: DataFrame, above: int = 100) -> DataFrame:
    """Learn the lexicon from training word occurrences."""
    return word_scores(frequent_words(word_class_counts(train_tokens), above))


def token_scores(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Attach each occurrence's lexicon score; words outside the lexicon score 0.

    A plain left equi-join: adaptive execution turns it into a broadcast join when
    the lexicon measures under the broadcast threshold at run time, and otherwise
    keeps a shuffle join whose skewed (hot-word) partitions it splits.
    """
    scores = lexicon.select("word", F.col("score").alias("_score"))
    joined = tokens.join(scores, "word", "left")
    return joined.withColumn("score", F.coalesce(F.col("_score"), F.lit(0.0))).drop("_score")


def document_scores(scored_tokens: DataFrame, key: list[str], label: str = "label") -> DataFrame:
    """Per document: label (smallest), number of word occurrences and summed score."""
    return scored_tokens.groupBy(*key).agg(
        F.min(label).alias(label),
        F.count(F.lit(1)).alias("words"),
        F.sum("score").alias("score"),
    )


def predict(doc_scores: DataFrame, label: str = "label") -> DataFrame:
    """prediction = 1 when the summed score is positive (above 1e-9), else 0; and correctness."""
    prediction = F.when(F.col("score") > POSITIVE_EPSILON, 1).otherwise(0)
    return doc_scores.withColumn("prediction", prediction).withColumn(
        "correct", F.col("prediction") == F.col(label)
    )
