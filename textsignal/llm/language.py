"""Language identification by word frequencies, with shorter and shorter n-grams for unseen words.

A known word adds its log frequency in each language. An unseen word is scored by the longest
character n-grams in it that are known: five characters first, then four, down to one. The text's
language is the one with the highest sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.llm.characters import Characters, chunked
from textsignal.llm.tables import stored

LONGEST = 5
#: Labelled texts to learn from, at most about this many.
TRAINING_TEXTS = 10_000
#: Most frequent words, and most frequent n-grams of each length, that the model keeps of a language.
TABLE_SIZE = 50_000
UNKNOWN = "und"
#: Occurrences that a word or n-gram never seen in a language is taken to have there.
SMOOTHING = 0.1


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _inner_ngrams(starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every n-gram inside the given words, and the index of its word."""
    counts = np.maximum(ends - starts - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    first = np.cumsum(counts) - counts
    return starts[word] + np.arange(len(word)) - first[word], word


def _counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences per language of each hashed word (size 0) and n-gram (its size)."""
    for frame in parts:
        for lang, texts in frame.groupby("lang")["text"]:
            for part in chunked(texts.tolist()):
                chars = Characters(part)
                starts, ends = chars.runs(_letters()[chars.codes])
                for n in range(LONGEST + 1):
                    at, _ = _inner_ngrams(starts, ends, n) if n else (starts, None)
                    hashes, counts = np.unique(
                        chars.hashes(at, at + n if n else ends).view(np.int64), return_counts=True
                    )
                    yield pd.DataFrame({"n": n, "hash": hashes, "lang": lang, "count": counts})


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and per size the sorted hashes with their log frequency in each language."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def _find(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, logs = self.tables[n]
        if not len(known):
            return np.zeros(0, dtype=np.int64), logs
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[at] == hashes)
        return hit, logs[at[hit]]

    def _word_scores(self, chars: Characters, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(starts), len(self.languages)))
        hit, logs = self._find(0, chars.hashes(starts, ends).view(np.int64))
        scores[hit] = logs
        unseen = np.setdiff1d(np.arange(len(starts)), hit, assume_unique=True)
        for n in range(LONGEST, 0, -1):
            at, word = _inner_ngrams(starts[unseen], ends[unseen], n)
            hit, logs = self._find(n, chars.hashes(at, at + n).view(np.int64))
            found = np.bincount(word[hit], minlength=len(unseen))
            resolved = found > 0
            for k in range(len(self.languages)):
                sums = np.bincount(word[hit], logs[:, k], len(unseen))
                scores[unseen[resolved], k] = sums[resolved] / found[resolved]
            unseen = unseen[~resolved]
        return scores

    def totals(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the summed scores of each language, and the number of words."""
        if not self.languages:
            return np.zeros((len(texts), 1)), np.zeros(len(texts))
        sums, words = [np.zeros((0, len(self.languages)))], [np.zeros(0)]
        for part in chunked(texts):
            chars = Characters(part)
            starts, ends = chars.runs(_letters()[chars.codes])
            _, owner = chars.owners(starts)
            scores = self._word_scores(chars, starts, ends)
            sums.append(np.stack([np.bincount(owner, s, len(part)) for s in scores.T], axis=1))
            words.append(np.bincount(owner, minlength=len(part)))
        return np.concatenate(sums), np.concatenate(words)

    def predict(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score``, the language's share of the likelihood.

        A null text, or one without a letter, is ``und`` with score 0. Equal languages give the
        first by name.
        """

        @F.pandas_udf("lang string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            sums, words = self.totals(texts.tolist())
            best = sums.argmax(axis=1)
            names = np.array(self.languages or [UNKNOWN], dtype=object)
            likelihood = 1.0 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            return pd.DataFrame(
                {
                    "lang": np.where(words > 0, names[best], UNKNOWN),
                    "score": np.where(words > 0, likelihood, 0.0),
                }
            )

        return predicted(text)


def fit_language(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    training_texts: int = TRAINING_TEXTS,
    table_size: int = TABLE_SIZE,
) -> LanguageModel:
    """Count words and n-grams in about ``training_texts`` of the documents with a language.

    The texts are chosen by a hash of their key. Without any such document every text is ``und``.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = training_texts / max(labelled.count(), 1)
    slot = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(slot < share).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = stored(
        sample.mapInPandas(_counted, "n int, hash long, lang string, count long")
        .groupBy("n", "hash", "lang")
        .agg(F.sum("count").alias("count")),
        "language_counts",
    )
    totals = counts.groupBy("n", "lang").agg(F.sum("count").alias("total")).toPandas()
    languages = sorted(totals["lang"].unique())
    tables = {}
    if not languages:
        return LanguageModel(languages, tables)
    by_count = Window.partitionBy("n", "lang").orderBy(F.desc("count"), "hash")
    place = F.min("place").over(Window.partitionBy("n", "hash"))
    frequent = (
        counts.withColumn("place", F.row_number().over(by_count))
        .withColumn("place", place)
        .where(F.col("place") <= table_size)
        .select("n", "hash", "lang", "count")
        .toPandas()
    )
    for n in range(LONGEST + 1):
        of_size = frequent[frequent["n"] == n]
        known, row = np.unique(of_size["hash"].to_numpy(np.int64), return_inverse=True)
        seen = np.zeros((len(known), len(languages)))
        seen[row, np.searchsorted(languages, of_size["lang"])] = of_size["count"]
        size = totals[totals["n"] == n].set_index("lang")["total"].reindex(languages).fillna(0).to_numpy(float)
        # What is unseen is equally rare in all languages, however few texts a language has.
        unseen = SMOOTHING / max(size.max(), 1.0)
        tables[n] = (known, np.log(seen / np.maximum(size, 1.0) + unseen))
    return LanguageModel(languages, tables)
