"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text has a feature when the n-gram with that hash occurs in it. The feature's value is the log of
how much more often toxic texts hold it than others do (Wang and Manning, "Baselines and Bigrams",
2012), and a logistic regression learns the weights on top.

Evidence adds up with length, so a text is scored in overlapping passages that cover all of it, and
is as toxic as its worst one. N-grams are told apart by their full 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.llm import logistic
from textsignal.llm.characters import GAP, Characters, chunked

SIZES = (3, 4, 5, 6)
#: Labelled texts to learn from, at most about this many.
TRAINING_TEXTS = 8_000
SHARES = 4
#: Characters from the start of one passage to that of the next; each reaches over two steps.
STEP = 1_250
#: Leading bits of a hash by which counts are grouped to be added up.
GROUP_BITS = 5
#: Leading bits of a hash by which most n-grams without a weight are passed over.
FILTER_BITS = 22


def _present(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted."""
    found = []
    for part in chunked(texts):
        chars = Characters(part)
        hashes = [chars.ngrams(n) for n in SIZES]
        for a, b in zip(chars.starts, chars.ends - GAP):
            found.append(np.unique(np.concatenate([h[a:b] for h in hashes])))
    return found


def _leading(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _summed(hashes: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, and the sum of the values of each."""
    keys, at = np.unique(np.concatenate(hashes), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(values), minlength=len(keys))


def _class_counts(share: pd.DataFrame) -> pd.DataFrame:
    """How many clean and toxic texts of a share hold each n-gram, as one row per hash group."""
    present, toxic = _present(share["text"].tolist()), share["label"].to_numpy() > 0
    none = [np.zeros(0, dtype=np.uint64)]
    counted = [
        np.unique(np.concatenate(none + [p for p, t in zip(present, toxic) if t == label]), return_counts=True)
        for label in (False, True)
    ]
    hashes = np.union1d(counted[0][0], counted[1][0])
    counts = np.zeros((2, len(hashes)), dtype="<i4")
    for row, (held, times) in zip(counts, counted):
        row[np.searchsorted(hashes, held)] = times
    edges = np.searchsorted(_leading(hashes, GROUP_BITS), np.arange((1 << GROUP_BITS) + 1))
    rows = [
        (share["share"].iloc[0], group, hashes[a:b].tobytes(), counts[0, a:b].tobytes(), counts[1, a:b].tobytes())
        for group, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return pd.DataFrame(rows, columns=["share", "part", "hashes", "clean", "toxic"])


def _total_counts(part: pd.DataFrame) -> pd.DataFrame:
    """Replace the counts of each share by those of all shares, and add the sums over the group."""
    hashes = [np.frombuffer(h, dtype="<u8") for h in part["hashes"]]
    result = part.copy()
    for label in ("clean", "toxic"):
        keys, total = _summed(hashes, [np.frombuffer(c, dtype="<i4") for c in part[label]])
        total += 1.0
        result[label] = [total[np.searchsorted(keys, h)].astype("<i4").tobytes() for h in hashes]
        result[f"all_{label}"] = total.sum()
    return result


class _Rows(Sequence):
    """Features of texts as (indices, values), with the intercept last; values are looked up late."""

    def __init__(self, present: list[np.ndarray], hashes: np.ndarray, ratio: np.ndarray):
        last = [len(hashes)]
        self.at = [np.append(np.searchsorted(hashes, p), last).astype(np.int32) for p in present]
        self.values = np.append(ratio, 1.0)

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        return self.at[row], self.values[self.at[row]]


@dataclass(frozen=True)
class ToxicityModel:
    """The n-gram hashes that have a weight, sorted, their weights, and an intercept.

    The log-count ratios are folded into the weights.
    """

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """Per text the highest sum of weights of the n-grams present in one of its passages."""
        size = len(self.hashes)
        if not size:
            return np.full(len(texts), self.intercept)
        near = np.zeros(1 << FILTER_BITS, dtype=bool)
        near[_leading(self.hashes, FILTER_BITS)] = True
        found = []
        for part in chunked(texts):
            chars = Characters(part)
            steps = -(-(chars.ends - GAP - chars.starts) // STEP)
            passages = np.maximum(steps - 1, 1)
            first = np.cumsum(passages) - passages
            keys = []
            for n in SIZES:
                hashes = chars.ngrams(n)
                at, owner = chars.owners(np.flatnonzero(near[_leading(hashes, FILTER_BITS)]))
                feature = np.minimum(np.searchsorted(self.hashes, hashes[at]), size - 1)
                known = self.hashes[feature] == hashes[at]
                at, owner, feature = at[known], owner[known], feature[known]
                step = (at - chars.starts[owner]) // STEP
                for passage in (np.maximum(step - 1, 0), np.minimum(step, passages[owner] - 1)):
                    keys.append((first[owner] + passage) * size + feature)
            keys = np.unique(np.concatenate(keys))
            sums = np.bincount(keys // size, self.weights[keys % size], minlength=passages.sum())
            found.append(np.maximum.reduceat(sums, first))
        return np.concatenate(found) + self.intercept if found else np.zeros(0)

    def score(self, text: Column) -> Column:
        """Probability that the most toxic passage of the text is toxic; null counts as empty."""
        return logistic.probability(text, self.margins)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    training_texts: int = TRAINING_TEXTS,
    ftrl: logistic.Ftrl = logistic.Ftrl(alpha=0.3, l1=3.0),
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1, about ``training_texts`` of them.

    Without any labelled text every score is one half. Only n-grams with a weight reach the driver.
    """
    sample = logistic.labelled_sample(docs, labels, label, training_texts, text, key)
    shares = logistic.dealt(sample, SHARES, key)
    columns = "share long, part long, hashes binary, clean binary, toxic binary"
    counts = (
        shares.groupBy("share")
        .applyInPandas(_class_counts, columns)
        .groupBy("part")
        .applyInPandas(_total_counts, f"{columns}, all_clean double, all_toxic double")
    )

    def fit(share: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        rows, counts = share.sort_values(["order", "text"]), counts.sort_values("part")
        hashes = np.frombuffer(b"".join(counts["hashes"]), dtype="<u8")
        clean, toxic = (
            np.frombuffer(b"".join(counts[c]), dtype="<i4") / counts[f"all_{c}"].sum() for c in ("clean", "toxic")
        )
        ratio = np.log(toxic / clean)
        features = _Rows(_present(rows["text"].tolist()), hashes, ratio)
        weights = ftrl.fit(features, rows["label"].to_numpy(dtype=float), len(hashes) + 1)
        used = np.flatnonzero(weights[:-1])
        found = (hashes[used].tobytes(), (weights[used] * ratio[used]).tobytes(), weights[-1])
        return pd.DataFrame([found], columns=["hashes", "weights", "intercept"])

    fitted = shares.groupBy("share").cogroup(counts.groupBy("share"))
    found = fitted.applyInPandas(fit, "hashes binary, weights binary, intercept double").collect()
    if not found:
        return ToxicityModel(np.zeros(0, dtype="<u8"), np.zeros(0, dtype="<f4"), 0.0)
    hashes, weights = _summed(
        [np.frombuffer(r.hashes, dtype="<u8") for r in found],
        [np.frombuffer(r.weights, dtype="<f8") for r in found],
    )
    intercept = sum(r.intercept for r in found) / len(found)
    return ToxicityModel(hashes, (weights / len(found)).astype("<f4"), intercept)
