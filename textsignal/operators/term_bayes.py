"""Multinomial naive Bayes on term counts, as plain aggregates and joins.

The model is a table of terms with their log ratio between up and down documents, so neither the
vocabulary nor a document has to fit in one row or on one machine. Groups of documents, such as
the stocks they are about, each get a model of their own in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.operators.metrics import auc_hard_column
from textsignal.session import written


def _log_ratio(up: Column, down: Column, smoothing: Column) -> Column:
    return F.log((up + smoothing) / (down + smoothing))


@dataclass(frozen=True)
class TermBayes:
    """``terms`` (group..., term, ratio) and ``groups`` (group..., prior, per_token)."""

    terms: DataFrame
    groups: DataFrame
    group: list[str]

    def predict(self, docs: DataFrame, counts: DataFrame, key: Sequence[str]) -> DataFrame:
        """``docs`` with ``prediction`` (0 on a tie) and ``probability`` of class 1.

        ``counts`` has (key..., term, n), and ``key`` includes the group. Terms outside the model
        add nothing. A group without training documents gives one half.
        """
        sums = counts.join(self.terms, [*self.group, "term"]).groupBy(*key).agg(
            F.sum(F.col("n") * F.col("ratio")).alias("_ratios"), F.sum("n").alias("_tokens")
        )
        scored = docs.join(sums, list(key), "left").join(self.groups, self.group, "left")
        none = F.lit(0.0)
        margin = (
            F.coalesce("prior", none)
            + F.coalesce("_ratios", none)
            - F.coalesce(F.col("_tokens") * F.col("per_token"), none)
        )
        return scored.select(
            *docs.columns,
            F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
            (1 / (1 + F.exp(-margin))).alias("probability"),
        )


def fit_term_bayes(
    docs: DataFrame,
    counts: DataFrame,
    key: Sequence[str],
    group: Sequence[str],
    smoothing: float = 1.0,
    min_df: int = 2,
) -> TermBayes:
    """Learn from training ``docs`` (key..., label 0 or 1) and their ``counts`` (key..., term, n).

    Terms found in fewer than ``min_df`` documents of a group are left out of its model.
    """
    s = F.lit(smoothing)
    labelled = counts.join(docs.select(*key, "label"), list(key))
    terms = (
        labelled.groupBy(*group, "term")
        .agg(
            F.count(F.lit(1)).alias("df"),
            F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("up"),
            F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("down"),
        )
        .where(F.col("df") >= min_df)
    )
    sizes = terms.groupBy(*group).agg(
        _log_ratio(F.sum("up"), F.sum("down"), s * F.count(F.lit(1))).alias("per_token")
    )
    classes = docs.groupBy(*group).agg(
        _log_ratio(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), s).alias("prior")
    )
    ratio = _log_ratio(F.col("up"), F.col("down"), s).alias("ratio")
    return TermBayes(
        terms.select(*group, "term", ratio), classes.join(sizes, list(group), "left"), list(group)
    )


def _log(value: Column) -> Column:
    """Natural logarithm, minus infinity for 0."""
    return F.when(value > 0, F.log(value)).otherwise(F.lit(float("-inf")))


def bayes_fold_scores(
    docs: DataFrame,
    counts: DataFrame,
    key: Sequence[str],
    smoothings: Sequence[float],
    folds: int = 3,
) -> list[tuple[float, int, float | None]]:
    """(smoothing, fold, ROC area of hard predictions) of naive Bayes, for all smoothings at once.

    ``docs`` has (key..., label 0 or 1, fold) and ``counts`` (key..., term, n) over the vocabulary.
    Terms are counted once per fold and class. The model that judges a fold is the total without that
    fold, so nothing is fitted, and one pass over the counts scores every document under every
    smoothing. The area is None for a fold that lacks a class.
    """
    key = list(key)
    classes, numbers = (0, 1), range(folds)

    def of(label: int, fold: int, value: Column) -> Column:
        return F.sum(F.when((F.col("label") == label) & (F.col("fold") == fold), value).otherwise(0))

    def elsewhere(parts: list) -> list:
        """Per fold the sum of the parts of all others."""
        return [sum(parts[:f] + parts[f + 1 :]) for f in numbers]

    labelled = counts.join(docs.select(*key, "label", "fold"), key)
    per_fold = labelled.groupBy("term").agg(*[of(c, f, F.col("n")).alias(f"n{c}_{f}") for c in classes for f in numbers])
    terms = written(
        per_fold.select(
            "term", *[F.array(*elsewhere([F.col(f"n{c}_{f}") for f in numbers])).alias(f"rest{c}") for c in classes]
        ),
        "fold_terms",
    )
    tokens = terms.agg(
        F.count("*"), *[F.coalesce(F.sum(F.col(f"rest{c}")[f]), F.lit(0)) for c in classes for f in numbers]
    ).first()
    sizes = docs.agg(*[F.coalesce(of(c, f, F.lit(1)), F.lit(0)) for c in classes for f in numbers]).first()
    others = [elsewhere(list(sizes[c * folds : (c + 1) * folds])) for c in classes]

    def known(values: Sequence[float]) -> Column:
        """The value of the row's fold."""
        return F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("fold"))

    sums = [
        F.sum(F.col("n") * _log(F.get(f"rest{c}", F.col("fold")) + s)).alias(f"sum{c}_{i}")
        for c in classes
        for i, s in enumerate(smoothings)
    ]
    found = labelled.join(terms, "term").groupBy(*key).agg(F.sum("n").alias("tokens"), *sums)
    scored = docs.select(*key, "label", "fold").join(found, key, "left").na.fill(0)

    def joint(c: int, i: int, s: float) -> Column:
        in_class = known([tokens[1 + c * folds + f] + s * tokens[0] for f in numbers])
        prior = known([others[c][f] + s for f in numbers])
        return _log(prior) + F.col(f"sum{c}_{i}") - F.col("tokens") * F.log(F.greatest(in_class, F.lit(1e-300)))

    predicted = scored.select(
        "label", "fold", *[(joint(1, i, s) > joint(0, i, s)).cast("int").alias(f"p{i}") for i, s in enumerate(smoothings)]
    )
    areas = predicted.groupBy("fold").agg(*[auc_hard_column("label", f"p{i}").alias(f"p{i}") for i in range(len(smoothings))])
    by_fold = {row["fold"]: row for row in areas.collect()}
    return [
        (s, f, by_fold[f][f"p{i}"] if f in by_fold else None) for i, s in enumerate(smoothings) for f in numbers
    ]
