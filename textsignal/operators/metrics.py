"""Classification metrics as one-row DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.operators.indexing import running_total


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, correct, accuracy (NULL when n = 0)."""
    correct = F.count_if(F.col(label) == F.col(prediction))
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        correct.alias("correct"),
        _ratio(correct, F.count(F.lit(1))).alias("accuracy"),
    )


def auc_hard_column(label: str = "label", prediction: str = "prediction"):
    """ROC area of 0/1 predictions, (TPR + TNR) / 2, as an aggregate; NULL with one class."""
    pos = F.count_if(F.col(label) == 1)
    neg = F.count_if(F.col(label) == 0)
    tp = F.count_if((F.col(label) == 1) & (F.col(prediction) == 1))
    tn = F.count_if((F.col(label) == 0) & (F.col(prediction) == 0))
    return F.when((pos > 0) & (neg > 0), (_ratio(tp, pos) + _ratio(tn, neg)) / 2)


def auc_hard(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n and the ROC area of hard 0/1 predictions."""
    return df.agg(F.count(F.lit(1)).alias("n"), auc_hard_column(label, prediction).alias("auc_hard"))


def auc_scores(
    df: DataFrame, label: str = "label", score: str = "probability", prediction: str = "prediction"
) -> DataFrame:
    """One row: n, exact ROC area of ``score`` (ties count one half) and accuracy.

    Rows are first reduced to one row per distinct score, by a partial aggregate. The number of
    negatives below each score is then a running total over ranges of scores.
    """
    per_score = df.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    ranked = running_total(per_score, score, "neg", "neg_below")
    area = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("q"),
    )
    auc = area.select(
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("wins") / (F.col("p") * F.col("q")))
    ).scalar()
    counts = accuracy(df, label, prediction)
    return counts.select("n", auc.alias("auc_scores"), "accuracy")
