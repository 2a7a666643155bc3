"""Rearrange texts so that a model learns to fill in their middle.

A text is cut twice, after lines chosen by a hash of its key, and its middle moves to the end:
``<P>prefix<S>suffix<M>middle``, or with the suffix first. Where the lines of a batch end is kept as
a learned index from rank to offset. Straight segments are fitted to all ends, and every end also has
its distance from the segment, which fits in two bytes. A cut is read off the segment and corrected by
that distance, so it is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsignal.llm.characters import chunked
from textsignal.llm.tables import packed, unpacked

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Largest distance of an offset from its segment: what a 16-bit residual holds.
MAX_ERROR = (1 << 15) - 1


@dataclass(frozen=True)
class RankIndex:
    """Ascending offsets by rank: where segments start, their slopes, and every offset's residual."""

    starts: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = MAX_ERROR) -> RankIndex:
        """Halve segments, each a line between its end points, until no offset is too far off."""
        starts = np.zeros(1, dtype=np.int64)
        ranks = np.arange(len(offsets))
        while True:
            last = np.append(starts[1:], len(offsets)) - 1
            slopes = (offsets[last] - offsets[starts]) / np.maximum(last - starts, 1)
            index = cls(starts, offsets[starts], slopes, np.zeros(0, dtype=np.int16))
            residuals = offsets - index._predicted(ranks)
            far = np.maximum.reduceat(np.abs(residuals), starts) > max_error
            if not far.any():
                return cls(starts, index.bases, slopes, residuals.astype(np.int16))
            starts = np.union1d(starts, (starts[far] + last[far] + 1) // 2)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[at] + np.rint(self.slopes[at] * (ranks - self.starts[at])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the given ranks."""
        return self._predicted(ranks) + self.residuals[ranks]


def _cut_texts(texts: list[str | None], first: np.ndarray, second: np.ndarray):
    """Per text its number of lines, and prefix, middle and suffix cut after two numbers of lines.

    A number is taken modulo the number of lines plus one.
    """
    encoded = [(t or "").encode() for t in texts]
    data = b"".join(encoded)
    ends = np.cumsum([len(e) for e in encoded])
    starts = np.append(0, ends[:-1])
    # Texts lie end to end, so every start and end of a text is a line's end too.
    line_ends = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == ord("\n")) + 1
    boundaries = np.union1d(np.append(0, ends), line_ends)
    index = RankIndex.fit(boundaries)
    origin = np.searchsorted(boundaries, starts)
    n = np.searchsorted(boundaries, ends) - origin
    a, b = first % (n + 1), second % (n + 1)
    low, high = index.offsets(origin + np.minimum(a, b)), index.offsets(origin + np.maximum(a, b))
    for i in range(len(texts)):
        parts = (data[starts[i] : low[i]], data[low[i] : high[i]], data[high[i] : ends[i]])
        yield int(n[i]), *(part.decode() for part in parts)


def _rearranged(text: str | None, keep: bool, suffix_first: bool, n: int, prefix: str, middle: str, suffix: str):
    if keep or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text or "", n, PLAIN, None, None
    parts = (PREFIX, prefix, SUFFIX, suffix) if not suffix_first else (SUFFIX, suffix, PREFIX, prefix)
    form = SUFFIX_FIRST if suffix_first else PREFIX_FIRST
    return "".join((*parts, MIDDLE, middle)), n, form, len(prefix), len(middle)


_FILLED = (
    T.StructType()
    .add("text", "string")
    .add("n", "long")
    .add("form", "string")
    .add("prefix_chars", "long")
    .add("middle_chars", "long")
)


@F.pandas_udf(_FILLED)
def _filled(
    text: pd.Series, first: pd.Series, second: pd.Series, keep: pd.Series, suffix_first: pd.Series
) -> pd.DataFrame:
    rows, at = [], 0
    for part in chunked(text.tolist()):
        here = slice(at, at + len(part))
        cuts = _cut_texts(part, first[here].to_numpy(), second[here].to_numpy())
        rows += [_rearranged(*row[:3], *row[3]) for row in zip(part, keep[here], suffix_first[here], cuts)]
        at += len(part)
    return pd.DataFrame(rows, columns=_FILLED.names).astype(
        {"prefix_chars": "Int64", "middle_chars": "Int64"}
    )


def fill_in_middle(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with a column ``fim``: the rearranged ``text``, and how it was made.

    The struct also holds ``n`` (lines of the text), ``form`` and the characters of prefix and middle
    (null in plain texts). ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these
    with the suffix first. Both choices and the cuts depend on ``seed`` and the key alone, so reruns
    and repeated rows agree.

    Texts that are null or empty, or hold one of the marks, stay plain; null becomes the empty text.
    Rows without a key share their draws. A column called ``fim`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    filled = _filled(
        F.col(text),
        draw(0),
        draw(1),
        draw(2) % 100 >= percent,
        draw(3) % 100 < suffix_first_percent,
    )
    return unpacked(packed(docs, filled.alias("fim")), "fim", F.col("fim"))


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from the one it made and its form."""
    marks = {PREFIX_FIRST: (PREFIX, SUFFIX, "$1$3$2"), SUFFIX_FIRST: (SUFFIX, PREFIX, "$2$3$1")}
    result = F.when(form == PLAIN, text)
    for name, (first, second, order) in marks.items():
        pattern = f"(?s)^{first}(.*?){second}(.*?){MIDDLE}(.*)$"
        result = result.when(form == name, F.regexp_replace(text, pattern, order))
    return result
