"""Naive Bayes forecasts of ordered documents, each by a model of the documents before it.

There is one model per document, but none is fitted. What a model knows of a term is a running sum
over the term's earlier documents. The size of its vocabulary and the words in it are running sums
over documents: each document adds the terms that it makes known and the words of those known before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.operators.lexicon import POSITIVE_EPSILON
from textsignal.session import written

MIN_DF = 2


def _of_class(label: int, value: Column) -> Column:
    return F.coalesce(F.when(F.col("label") == label, value), F.lit(0))


def past_terms(docs: DataFrame, counts: DataFrame, at: str) -> DataFrame:
    """``counts`` (at, term, n) with ``up``, ``down`` and ``df``: the term in earlier labelled documents.

    Unlabelled documents teach nothing. A term has at most one row per document, so no group is large.
    """
    before = Window.partitionBy("term").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    labelled = counts.join(docs.select(at, "label"), at)

    def earlier(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    found = {"up": _of_class(1, F.col("n")), "down": _of_class(0, F.col("n")), "df": F.col("label").isNotNull().cast("long")}
    return written(labelled.select("*", *[earlier(v).alias(name) for name, v in found.items()]), "past_terms")


def past_totals(docs: DataFrame, past: DataFrame, at: str, min_df: int = MIN_DF) -> DataFrame:
    """``docs`` with the size of each one's model: ``terms``, ``up_words``, ``down_words``, ``up_docs``, ``down_docs``."""
    taught = past.where(F.col("label").isNotNull() & (F.col("df") >= min_df - 1))
    new = F.col("df") == min_df - 1
    added = taught.groupBy(at).agg(
        F.count_if(new).alias("terms"),
        F.sum(_of_class(1, F.col("n")) + F.when(new, F.col("up")).otherwise(0)).alias("up_words"),
        F.sum(_of_class(0, F.col("n")) + F.when(new, F.col("down")).otherwise(0)).alias("down_words"),
    )
    # One row per document: as many as there are trading days.
    before = Window.orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    per_doc = docs.join(added, at, "left").withColumns(
        {"up_docs": _of_class(1, F.lit(1)), "down_docs": _of_class(0, F.lit(1))}
    )
    names = ("terms", "up_words", "down_words", "up_docs", "down_docs")
    return per_doc.select(*docs.columns, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in names])


def _weight(side: str) -> Column:
    """Log weight of a term in the class, in its document's model."""
    return F.log((F.col(side) + 1) / (F.col(f"{side}_words") + F.col("terms")))


def contributions(totals: DataFrame, past: DataFrame, at: str, min_df: int = MIN_DF) -> DataFrame:
    """(at, term, n, contribution): how far each known term of a document speaks for up."""
    known = past.where(F.col("df") >= min_df).select(at, "term", "n", "up", "down")
    sizes = totals.select(at, "terms", "up_words", "down_words")
    value = F.col("n") * (_weight("up") - _weight("down"))
    return known.join(sizes, at).select(at, "term", "n", value.alias("contribution"))


def forecasts(totals: DataFrame, parts: DataFrame, at: str) -> DataFrame:
    """``totals`` with ``prediction`` (0 on a tie) and ``probability`` of up; one half without a past."""
    sums = parts.groupBy(at).agg(F.sum("contribution").alias("_sum"))
    prior = F.log((F.col("up_docs") + 1) / (F.col("down_docs") + 1))
    margin = prior + F.coalesce("_sum", F.lit(0.0))
    return totals.join(sums, at, "left").select(
        *totals.columns,
        F.when(margin > POSITIVE_EPSILON, 1.0).otherwise(0.0).alias("prediction"),
        (1 / (1 + F.exp(-margin))).alias("probability"),
    )


def backtest(forecast: DataFrame, at: str) -> DataFrame:
    """What following the forecasts would have earned, beside holding on all days: two rows.

    ``forecast`` has one row per trading day, so a strategy's days fit in one row.
    """
    strategies = forecast.sparkSession.createDataFrame([("forecast",), ("hold",)], "strategy string")
    each = F.explode(F.array(F.lit("forecast"), F.lit("hold"))).alias("strategy")
    days = forecast.where(F.col("move").isNotNull()).select(at, "move", "prediction", each)
    days = days.withColumn("held", (F.col("strategy") == "hold") | (F.col("prediction") == 1))
    step = F.when(F.col("held"), 1 + F.col("move") / 100).otherwise(1.0).alias("step")
    steps = days.groupBy("strategy").agg(
        F.count("*").alias("days"),
        F.count_if("held").alias("held"),
        F.sort_array(F.collect_list(F.struct(at, step))).alias("steps"),
    )

    def follow(state: Column, day: Column) -> Column:
        value = state["value"] * day["step"]
        peak = F.greatest(state["peak"], value)
        fall = F.greatest(state["fall"], 100 * (peak - value) / peak)
        return F.struct(value.alias("value"), peak.alias("peak"), fall.alias("fall"))

    start = F.struct(F.lit(1.0).alias("value"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("fall"))
    end = steps.withColumn("end", F.aggregate("steps", start, follow))
    result = end.select(
        "strategy",
        "days",
        "held",
        (100 * (F.col("end.value") - 1)).alias("total_return"),
        F.col("end.fall").alias("max_drawdown"),
    )
    return strategies.join(result, "strategy", "left").na.fill(0)
