"""Text quality: logistic regression over hashed word n-grams, learned with FTRL updates.

A text's features are its words and word pairs, hashed into a table of weights, each with its
share of the text as value. A score is the sparse dot product of the two. A word that repeats the
one before it counts as the feature "again", whatever the word is, so that stuck text is
recognised in words never seen before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from textsignal.llm import logistic
from textsignal.llm.characters import Characters, chunked, mixed

BITS = 18
#: Labelled texts to learn from, at most about this many.
TRAINING_TEXTS = 10_000
SHARES = 4
_AGAIN = np.uint64(1)
_PAIR = np.uint64(0xA0761D6478BD642F)
_SPACES = np.array([9, 10, 11, 12, 13, 32], dtype=np.uint32)


def _hashed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indices, their values and the text each belongs to, with repeats."""
    slots, values, owners = [], [], []
    base = 0
    for part in chunked(texts):
        chars = Characters(part)
        starts, ends = chars.runs(~np.isin(chars.codes, _SPACES))
        _, owner = chars.owners(starts)
        words = chars.hashes(starts, ends)
        repeats = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
        words[repeats] = _AGAIN
        within = np.flatnonzero(owner[1:] == owner[:-1])
        pairs = mixed(words[within] * _PAIR + words[within + 1])
        sizes = np.bincount(owner, minlength=len(part))
        for hashes, of in ((mixed(words), owner), (pairs, owner[within])):
            slots.append((hashes >> np.uint64(64 - BITS)).astype(np.int64))
            values.append(1.0 / np.sqrt(sizes[of]))
            owners.append(of + base)
        base += len(part)
    empty = np.zeros(0, dtype=np.int64)
    return (
        np.concatenate([empty, *slots]),
        np.concatenate([np.zeros(0), *values]),
        np.concatenate([empty, *owners]),
    )


def _features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    slots, values, owners = _hashed(texts)
    keys, at = np.unique(owners << BITS | slots, return_inverse=True)
    summed = np.bincount(at, values, minlength=len(keys))
    cuts = np.searchsorted(keys >> BITS, np.arange(len(texts) + 1))
    slots = keys & ((1 << BITS) - 1)
    return [
        (np.append(slots[a:b], 1 << BITS), np.append(summed[a:b], 1.0))
        for a, b in zip(cuts[:-1], cuts[1:])
    ]


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed word n-gram and an intercept."""

    weights: np.ndarray
    intercept: float

    def margins(self, texts: list[str | None]) -> np.ndarray:
        slots, values, owners = _hashed(texts)
        return np.bincount(owners, self.weights[slots] * values, len(texts)) + self.intercept

    def score(self, text: Column) -> Column:
        """Probability that the text is of good quality; null counts as empty."""
        return logistic.probability(text, self.margins)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    training_texts: int = TRAINING_TEXTS,
    ftrl: logistic.Ftrl = logistic.Ftrl(alpha=1.0, l1=0.1),
) -> QualityModel:
    """Learn from the documents that ``labels`` marks 0 or 1, about ``training_texts`` of them.

    Without any labelled text every score is one half.
    """
    sample = logistic.labelled_sample(docs, labels, label, training_texts, text, key)
    weights = logistic.fit_logistic(sample, _features, (1 << BITS) + 1, ftrl, SHARES, key)
    return QualityModel(weights[:-1].copy(), float(weights[-1]))
