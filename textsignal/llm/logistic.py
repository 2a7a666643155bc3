"""Logistic regression over hashed sparse features, fitted with FTRL-Proximal updates.

A bounded sample of labelled texts is dealt to a few tasks. Each task fits a model on its share,
and the average of their weights is the result (iterative parameter mixing with one round). The
method is McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.llm.tables import stored

#: Sparse rows: for each text the indices of its features and their values.
Features = Callable[[list[str | None]], list[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Ftrl:
    """Learning rate ``alpha``, its offset ``beta``, and the two penalties."""

    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 3

    def fit(self, rows: Sequence, labels: np.ndarray, size: int) -> np.ndarray:
        """Weights of ``size`` features; the last one is the intercept and carries no penalty."""
        z, n = np.zeros(size), np.zeros(size)
        l1, l2 = np.full(size, self.l1), np.full(size, self.l2)
        l1[-1] = l2[-1] = 0.0

        def weights(at):
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0.0)
            return -shrunk / ((self.beta + np.sqrt(n[at])) / self.alpha + l2[at])

        order = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in order.permutation(len(rows)):
                at, values = rows[row]
                w = weights(at)
                p = 1.0 / (1.0 + np.exp(-np.clip(w @ values, -30, 30)))
                g = (p - labels[row]) * values
                old = np.sqrt(n[at])
                n[at] += g * g
                z[at] += g - (np.sqrt(n[at]) - old) / self.alpha * w
        return weights(np.arange(size))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, bound: int, text: str, key: str
) -> DataFrame:
    """About ``bound`` labelled texts (text, label), chosen by a hash of their key.

    The choice is made on both tables before they meet, so only the sample is shuffled. Rows with
    a null label or key are left out; a document labelled twice counts twice.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
    total = known.count()
    slot = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = bound / max(total, 1)
    chosen = docs.select(F.col(key), F.col(text).alias("text")).where(slot < share)
    return stored(chosen.join(known.where(slot < share), key).select(key, "text", "label"), "sample")


def dealt(sample: DataFrame, shares: int, key: str) -> DataFrame:
    """The sample with its ``share``, and the ``order`` that makes learning repeatable."""
    order = F.xxhash64(key)
    return sample.select("text", "label", order.alias("order"), F.pmod(order, F.lit(shares)).alias("share"))


def per_share(sample: DataFrame, shares: int, work: Callable, key: str) -> list[np.ndarray]:
    """Run ``work(texts, labels) -> array`` on ``shares`` disjoint parts; returns the arrays.

    The sample is bounded, so a share fits in a task, and there are never more results than shares.
    """

    def run(share: pd.DataFrame) -> pd.DataFrame:
        rows = share.sort_values(["order", "text"])
        result = work(rows["text"].tolist(), rows["label"].to_numpy(dtype=float))
        return pd.DataFrame({"result": [result.astype("<f4").tobytes()]})

    rows = dealt(sample, shares, key).groupBy("share").applyInPandas(run, "result binary").collect()
    return [np.frombuffer(row.result, dtype="<f4") for row in rows]


def fit_logistic(
    sample: DataFrame, features: Features, size: int, ftrl: Ftrl, shares: int, key: str
) -> np.ndarray:
    """Average weights over the shares; all zero when there is nothing to learn from."""

    def work(texts, labels):
        return ftrl.fit(features(texts), labels, size)

    found = per_share(sample, shares, work, key)
    return np.mean(found, axis=0) if found else np.zeros(size, dtype="<f4")


def probability(text: Column, margins: Callable[[list[str | None]], np.ndarray]) -> Column:
    """Column of logistic scores from a function that gives each text's margin."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(margins(texts.tolist()), -30, 30))))

    return scored(text)
