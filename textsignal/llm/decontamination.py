"""Benchmark decontamination with suffix arrays over the documents' words.

Each shard of documents becomes one sequence of word numbers, and the suffixes of that sequence
are sorted. Every suffix of every test item is then looked up by binary search, which gives all
places that share its first ``min_words`` words. The suffixes at those places are then sorted among
those of the items found. The longest verbatim match of each is with a neighbour in that order.

Only words that some item holds can match, so all others share the number 0 and no suffix starts
with them. That keeps the sorted part small without losing a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.llm.tables import packed, unpacked

#: Characters of documents that one suffix array covers; a longer document is still taken whole.
SHARD = 1 << 22
#: Characters of test items that are searched for in one pass over the documents.
ITEM_BATCH = 1 << 24
#: A passage: its first word and number of words, the item that holds it and its first word there.
PASSAGE = "start: long, length: long, item: string, item_start: long"
#: Everything but ASCII letters, digits and non-ASCII characters parts words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes that begin with a nonzero number, ordered by ``depth`` numbers.

    ``sequence`` must end with a zero. Ranks by one number give ranks by two, those by four, and
    so on, until ``depth`` is reached or no two suffixes are equal.
    """
    starts = np.flatnonzero(sequence)
    rank = sequence.astype(np.int64)
    span = 1
    while True:
        after = np.minimum(starts + span, len(sequence) - 1)
        # A suffix that has ended holds a zero within the span, and ranks below all longer ones.
        keys = rank[starts] << 32 | rank[after]
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
        rank = np.zeros(len(sequence), dtype=np.int64)
        rank[starts] = np.cumsum(new)
        span *= 2
        if span >= depth or new.all():
            return starts


def _search(
    sequence: np.ndarray, suffixes: np.ndarray, windows: np.ndarray, after: bool
) -> np.ndarray:
    """Binary search of every window among the sorted suffixes.

    Gives the first suffix that does not sort before the window or, with ``after``, the first
    that sorts after all suffixes beginning with it. A window ends at its first zero.
    """
    low = np.zeros(len(windows), dtype=np.int64)
    high = np.full(len(windows), len(suffixes))
    last = len(sequence) - 1
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        order = np.zeros(len(open_), dtype=np.int64)
        for k in range(windows.shape[1]):
            wanted = windows[open_, k]
            found = sequence[np.minimum(suffixes[middle] + k, last)]
            order = np.where((order == 0) & (wanted > 0), np.sign(found - wanted), order)
        right = order <= 0 if after else order < 0
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def longest_matches(
    text: np.ndarray, starts: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each start in ``text``, the length of its longest match in ``items`` and where that is.

    Both sequences hold word numbers, each part of them ending with a zero that no match crosses.
    """
    joint = np.concatenate((text, items)).astype(np.int64)
    last = len(joint) - 1
    ends = np.flatnonzero(joint == 0)
    # Ends must differ from each other. Those of the text rank below all words, the others above.
    order = np.arange(len(ends))
    joint += len(ends)
    joint[ends] = np.where(ends < len(text), order, joint.max() + 1 + order)
    # Level k ranks all suffixes by their first 2 ** k words.
    levels = [np.unique(joint, return_inverse=True)[1].astype(np.int32)]
    while levels[-1].max() < last:
        rank = levels[-1].astype(np.int64)
        after = np.minimum(np.arange(last + 1) + (1 << (len(levels) - 1)), last)
        levels.append(np.unique(rank << 32 | rank[after], return_inverse=True)[1].astype(np.int32))

    suffixes = len(text) + np.flatnonzero(items)
    suffixes = suffixes[np.argsort(levels[-1][suffixes])]
    above = np.searchsorted(levels[-1][suffixes], levels[-1][starts])
    longest = np.zeros(len(starts), dtype=np.int64)
    place = np.zeros(len(starts), dtype=np.int64)
    for neighbour in (np.minimum(above, len(suffixes) - 1), np.maximum(above - 1, 0)):
        other = suffixes[neighbour]
        length = np.zeros(len(starts), dtype=np.int64)
        for k in reversed(range(len(levels))):
            length += (levels[k][starts + length] == levels[k][other + length]).astype(np.int64) << k
        place = np.where(length > longest, other - len(text), place)
        longest = np.maximum(longest, length)
    return longest, place


class ItemIndex:
    """The distinct windows of some test items, as word numbers, and the items that hold each."""

    def __init__(self, items: Iterable[tuple[str, str]], min_words: int):
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[str, np.ndarray]] = []
        holders: dict[tuple[int, ...], set[int]] = {}
        for item, text in sorted(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - min_words + 1) if words else 0):
                holders.setdefault(tuple(words[at : at + min_words]), set()).add(len(self.items))
            self.items.append((item, np.array([*words, 0])))
        self.holders = [sorted(h) for h in holders.values()]
        self.windows = np.zeros((len(holders), min_words), dtype=np.int64)
        for row, window in enumerate(holders):
            self.windows[row, : len(window)] = window
        self.lengths = (self.windows > 0).sum(axis=1)

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, list, list]]:
        """Per text its number of words, its longest verbatim passages and the items it matches."""
        numbers = [[self.numbers.get(w, 0) for w in words_of(t)] for t in texts]
        ends = np.cumsum([len(n) + 1 for n in numbers])
        sequence = np.zeros(ends[-1], dtype=np.int64)
        for end, of_text in zip(ends, numbers):
            sequence[end - 1 - len(of_text) : end - 1] = of_text
        suffixes = suffix_array(sequence, self.windows.shape[1])
        first = _search(sequence, suffixes, self.windows, after=False)
        count = _search(sequence, suffixes, self.windows, after=True) - first
        window = np.repeat(np.arange(len(count)), count)
        places = suffixes[np.arange(len(window)) - np.repeat(np.cumsum(count) - count - first, count)]

        items: dict[int, set[str]] = {}
        held = np.unique(np.stack((np.searchsorted(ends, places, side="right"), window)), axis=1)
        for text, at in held.T.tolist():
            items.setdefault(text, set()).update(self.items[i][0] for i in self.holders[at])
        passages: dict[int, list] = {}
        for start, length, item, item_start in self._passages(sequence, places, window):
            text = int(np.searchsorted(ends, start, side="right"))
            passages.setdefault(text, []).append(
                {
                    "start": start - int(ends[text]) + 1 + len(numbers[text]),
                    "length": length,
                    "item": item,
                    "item_start": item_start,
                }
            )
        for text, words in enumerate(numbers):
            yield len(words), passages.get(text, []), sorted(items.get(text, ()))

    def _passages(
        self, sequence: np.ndarray, places: np.ndarray, window: np.ndarray
    ) -> Iterator[tuple[int, int, str, int]]:
        """The longest matches (start, length, item, start in the item) that no other one covers."""
        if not len(places):
            return
        edges = np.zeros(len(sequence) + 1, dtype=np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + self.lengths[window], -1)
        hit = np.cumsum(edges[:-1]) > 0
        # Only words inside a match matter, and one end after each run of them.
        kept = np.flatnonzero(hit | np.concatenate(([False], hit[:-1])))
        starts = np.searchsorted(kept, np.unique(places))
        found = sorted({i for w in np.unique(window).tolist() for i in self.holders[w]})
        item_ends = np.cumsum([len(self.items[i][1]) for i in found])
        lengths, at = longest_matches(
            np.where(hit[kept], sequence[kept], 0), starts, np.concatenate([self.items[i][1] for i in found])
        )
        stops = starts + lengths
        longest = stops > np.concatenate(([0], np.maximum.accumulate(stops)[:-1]))
        owner = np.searchsorted(item_ends, at, side="right")
        for n in np.flatnonzero(longest).tolist():
            item, words = self.items[found[owner[n]]]
            item_start = int(at[n] - item_ends[owner[n]]) + len(words)
            yield int(kept[starts[n]]), int(lengths[n]), item, item_start


def _item_batches(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """Test items in batches of at most ``ITEM_BATCH`` characters, a longer item by itself."""
    batch: list[tuple[str, str]] = []
    size = 0
    known = items.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    for row in known.select(F.col(key).cast("string"), text).toLocalIterator():
        if batch and size + len(row[1]) > ITEM_BATCH:
            yield batch
            batch, size = [], 0
        batch.append((row[0], row[1]))
        size += len(row[1])
    yield batch


def _found(text: Column, index) -> Column:
    """Matches of one broadcast item index as a struct column."""

    @F.pandas_udf(f"n_words long, passages array<struct<{PASSAGE}>>, items array<string>")
    def matched(texts: pd.Series) -> pd.DataFrame:
        rows, shard, size = [], [], 0
        for each in [*texts, None]:
            shard.append(each)
            size += len(each or "")
            if size >= SHARD or len(rows) + len(shard) > len(texts):
                rows += index.value.matches(shard)
                shard, size = [], 0
        return pd.DataFrame(rows[: len(texts)], columns=["n_words", "passages", "items"])

    return matched(text)


def _covered(passages: Column) -> Column:
    """Number of words inside at least one of the passages, which may overlap."""
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(seen: Column, passage: Column) -> Column:
        end = passage["start"] + passage["length"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], passage["start"]))
        return F.struct(
            F.greatest(seen["end"], end).alias("end"),
            (seen["words"] + new).cast("long").alias("words"),
        )

    return F.aggregate(F.array_sort(passages), none, add, lambda seen: seen["words"])


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` with a column ``benchmark``: what each document shares verbatim with test items.

    The struct holds ``n_words``, ``n_hit`` (words inside a shared run of ``min_words`` words, or
    inside a whole item of fewer), ``passages`` (the longest verbatim matches, each with one item and
    its place there; they may overlap, but none lies inside another of its batch of items) and
    ``items`` (their ids as strings, sorted). A null text has no words; items with a null id or
    text are ignored. All rows and columns stay, but a column called ``benchmark`` gives way.

    The items are read in batches of bounded size, each broadcast by itself.
    """
    context = docs.sparkSession.sparkContext
    found = [
        _found(F.col("text"), context.broadcast(ItemIndex(batch, min_words)))
        for batch in _item_batches(items, item_key, item_text)
    ]
    names = [f"found{n}" for n in range(len(found))]
    matched = packed(docs, F.col(text).alias("text")).withColumns(dict(zip(names, found)))
    passages = F.flatten(F.array(*[F.col(n)["passages"] for n in names]))
    shared = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))))
    benchmark = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        _covered(passages).alias("n_hit"),
        F.array_sort(passages).alias("passages"),
        shared.alias("items"),
    )
    return unpacked(matched, "benchmark", benchmark)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, min_words: int = 10, text: str = "text"
) -> DataFrame:
    """Remove the documents that share a passage with a test item; columns stay as they are."""
    matched = benchmark_matches(packed(docs, F.col(text).alias("text")), items, min_words)
    return matched.where("benchmark.n_hit = 0").select("row.*")
