"""Compare the sources of each language by the words they use.

A word's share in a group of texts is its count plus one, in billionths of the group's words and
vocabulary. The divergence of two shares p and q of a word is (p - q)^2 / q, in whole numbers.

Sources are compared pair by pair over the whole vocabulary of their language. Terms are spread over
the cluster, each task adds up its own terms for all pairs, and only these sums are combined.

The words that set a source apart from its language are found by a dominance skyband. Between two words of a
source, one is ahead for certain if it is at least as frequent in the source, at most as frequent in
the language, and first by name. A word with k such others cannot be among the first k. Each task
keeps the words with fewer than k, and only these are ranked by their exact value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.llm.tables import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Terms of a source whose skyband one task finds at a time, and slices merged into one.
SLICE_TERMS = 50_000
MERGED_SLICES = 16
#: Ranges per measure in the first, coarse comparison of terms, and terms compared at a time after it.
GRID = 48
BLOCK = 256
#: Shares (sources x terms) that one task compares at a time.
SLICE_CELLS = 250_000
#: Bytes of text whose terms are counted at once; a longer text is still taken whole.
TEXT_BYTES = 8_000_000
GROUP = ["lang", "source"]

#: Makes A-Z lower case and every other ASCII character but a-z a space; the bytes of all others stay.
_TO_TERMS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of about ``TEXT_BYTES``, as counting takes many times a text's size."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // TEXT_BYTES, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _words(texts: pa.Array) -> pa.Array:
    """The list of terms of each text."""
    spaced = [t.encode().translate(_TO_TERMS) for t in texts.to_pylist()]
    return pc.ascii_split_whitespace(pa.array(spaced, pa.binary()).cast(pa.string()))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group; an empty term stands for the group itself."""
    for batch in _runs(batches):
        groups = pa.Table.from_batches([batch]).select(GROUP).to_pandas()
        group = groups.groupby(GROUP, sort=False).ngroup().to_numpy()
        names = groups.drop_duplicates()
        words = _words(batch["text"])
        lengths, terms = words.value_lengths().to_numpy(), words.flatten().dictionary_encode()
        del words
        size = len(terms.dictionary) + 1
        first = np.arange(len(lengths)) * size
        # Each document also has the term after the last one, which is empty.
        pairs = np.append(np.repeat(first, lengths), first + size - 1)
        pairs[: len(terms)] += terms.indices.to_numpy()
        pairs, n = np.unique(pairs, return_counts=True)
        found, row = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
        owner = names.iloc[found // size]
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array(owner["lang"], pa.string()),
                "source": pa.array(owner["source"], pa.string()),
                "term": pa.concat_arrays([terms.dictionary, pa.array([""])]).take(pa.array(found % size)),
                "n": np.bincount(row, n).astype(np.int64),
                "documents": np.bincount(row),
            }
        )


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per language, source and term: occurrences ``n`` and ``documents`` that hold it.

    Terms are runs of letters, where every character beyond ASCII counts as one, with A-Z in lower
    case. Each group also has a row with an empty term. Nulls count as empty strings.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    found = docs.select(*columns).mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str | Column, total: str, vocabulary: str | Column = "vocabulary") -> Column:
    """1 + floor(SCALE * (n + 1) / (total + vocabulary)); decimals keep large products exact."""
    n = F.col(n) if isinstance(n, str) else n
    vocabulary = F.col(vocabulary) if isinstance(vocabulary, str) else vocabulary
    product = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", product, (F.col(total) + vocabulary).cast("decimal(19,0)"))


def _cells(values: np.ndarray) -> np.ndarray:
    """Place of each value among about equal ranges of ascending values; equal values share one."""
    return np.searchsorted(np.sort(values), values) * GRID // len(values)


def _surely_behind(n: np.ndarray, lang_n: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """True for terms with at least ``k`` terms in cells of a grid that are ahead in all three ways."""
    cells = tuple(_cells(values) for values in (-n, lang_n, name))
    ahead = np.zeros((GRID + 1,) * 3, dtype=np.int32)
    np.add.at(ahead, tuple(c + 1 for c in cells), 1)
    for axis in range(3):
        np.cumsum(ahead, axis=axis, out=ahead)
    return ahead[cells] >= k


def skyband(n: np.ndarray, lang_n: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Positions of the terms with fewer than ``k`` others that are ahead of them for certain.

    It is enough to count those ahead within the skyband: a term with k others ahead has k there.
    """
    name = np.empty(len(terms), dtype=np.int64)
    name[np.argsort(terms, kind="stable")] = np.arange(len(terms))
    order = np.lexsort((name, lang_n, -n))
    order = order[~_surely_behind(n, lang_n, name, k)[order]]
    points = np.stack([np.unique(lang_n, return_inverse=True)[1], name]).astype(np.int32)
    kept = order[:0]
    # Terms are taken in an order in which those ahead of a term come before it.
    for block in np.array_split(order, len(order) // BLOCK + 1):
        count = np.zeros(len(block), dtype=np.int64)
        for others, earlier in ((kept, None), (block, np.tri(len(block), k=-1, dtype=bool))):
            ahead = points[0][others] <= points[0][block, None]
            ahead &= points[1][others] <= points[1][block, None]
            count += np.count_nonzero(ahead if earlier is None else ahead & earlier, axis=1)
        kept = np.concatenate([kept, block[count < k]])
    return kept


def _keep_skyband(terms: pd.DataFrame, k: int) -> pd.DataFrame:
    return terms.iloc[skyband(*(terms[c].to_numpy() for c in ("n", "lang_n", "term")), k)]


def _skybands(kept: DataFrame, vocabulary: int, k: int) -> DataFrame:
    """The skyband of each group's terms, merged from those of slices of bounded size."""
    slices = vocabulary // SLICE_TERMS + 1
    while True:
        part = F.pmod(F.xxhash64("term"), F.lit(slices))
        kept = kept.groupBy(*GROUP, part).applyInPandas(lambda terms: _keep_skyband(terms, k), kept.schema)
        if slices == 1:
            return kept
        slices = slices // MERGED_SLICES + 1 if slices > MERGED_SLICES else 1


def _pair_sums(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every ordered pair of a language's sources, summed over some of its terms."""
    sources = sources.sort_values("source")
    names = sources["source"].to_numpy()
    found, column = np.unique(terms["term"], return_inverse=True)
    p = np.repeat(sources["absent"].to_numpy()[:, None], len(found), axis=1)
    p[np.searchsorted(names, terms["source"]), column] = terms["p"]
    return pd.DataFrame(
        {
            "lang": sources["lang"].iloc[0],
            "source": np.repeat(names, len(names)),
            "item": np.tile(names, len(names)),
            "value": np.concatenate([((a - p) ** 2 // p).sum(axis=1) for a in p]),
        }
    )


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How far each source of a language is from the others, and the terms that set it apart.

    Returns (lang, source, part, item, value, rank). In part ``pair`` the item is another source of
    the language, and the value is their divergence summed over the vocabulary: the terms found in at least
    ``min_documents`` documents of the language. In part ``term`` the item is one of up to
    ``top_terms`` terms with a larger share in the source than in the language. Ranks start at 1 for
    the largest value, and equal values are ordered by item.

    Nulls count as empty strings. A source without words is compared like any other. In a language
    without vocabulary all divergences are 0. Repeated rows count each time; other columns of
    ``docs`` are not used.
    """
    counts = stored(term_counts(docs, text, lang, source), "term_counts")
    same_term = Window.partitionBy("lang", "term")
    terms = stored(
        counts.where("term != ''")
        .select(
            *GROUP,
            "term",
            "n",
            F.sum("n").over(same_term).alias("lang_n"),
            F.sum("documents").over(same_term).alias("documents"),
            (F.col("source") == F.min("source").over(same_term)).alias("first"),
        )
        .where(F.col("documents") >= min_documents),
        "kept_terms",
    )
    languages = terms.where("first").groupBy("lang").agg(
        F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total")
    )
    totals = terms.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = stored(
        counts.where("term = ''").select(*GROUP).join(languages, "lang", "left").join(totals, GROUP, "left").na.fill(0),
        "source_totals",
    )
    vocabulary, sources = groups.groupBy("lang").agg(
        F.max("vocabulary").alias("v"), F.count("*").alias("s")
    ).agg(F.coalesce(F.max("v"), F.lit(0)), F.coalesce(F.max("s"), F.lit(0))).first()

    def shares(rows: DataFrame) -> DataFrame:
        return rows.join(groups, GROUP).select(
            *GROUP, "term", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")
        )

    candidates = _skybands(terms.select(*GROUP, "term", "n", "lang_n"), vocabulary, top_terms)
    apart = shares(candidates).where("p > q")
    apart = apart.select(*GROUP, F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))

    slices = vocabulary * sources // SLICE_CELLS + 1
    part = F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice")
    everywhere = groups.select(
        *GROUP,
        _share(F.lit(0), "total", F.greatest("vocabulary", F.lit(1))).alias("absent"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
    )
    pairs = (
        shares(terms)
        .select(*GROUP, "term", "p", part)
        .groupBy("lang", "slice")
        .cogroup(everywhere.groupBy("lang", "slice"))
        .applyInPandas(_pair_sums, "lang string, source string, item string, value long")
        .where("source != item")
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )
    top = _ranked(apart, "term").where(F.col("rank") <= top_terms)
    return _ranked(pairs, "pair").unionByName(top)
