"""Repeated lines, fill-in-the-middle texts and source differences, against plain versions."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from textsignal.llm import divergence, queries
from textsignal.llm.fill_in_middle import RankIndex, fill_in_middle
from textsignal.llm.repeated_lines import LineRuns, drop_repeated_lines

WHITE = " \t\n\v\f\r"
ASCII_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
LONG = "This line is long enough to be compared with ÉCOLE and others"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Made up: texts of shared lines in other case and spacing, with empty and null ones."""
    rng = random.Random(seed)
    pool = [f"{LONG} {i}" for i in range(12)] + ["short", "", "  ", "x" * 39, "Straße " * 8, "Ⅰ\U0001f600" * 20]
    changes = (str, str.upper, lambda t: t.translate(ASCII_LOWER), lambda t: f" \t{t}\r", lambda t: t + "!")
    texts = ["\n".join(rng.choice(changes)(rng.choice(pool)) for _ in range(rng.randrange(1, 9))) for _ in range(n)]
    return texts + ["", None, "\n", "\n\n", LONG + " 0\n" + LONG + " 0\n"]


def lines_kept(docs: dict[int, str | None]) -> dict[int, tuple]:
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            key = line.strip(WHITE).translate(ASCII_LOWER)
            if len(key) >= 40:
                holders[key].add(i)
    owner = {key: max(ids) for key, ids in holders.items() if len(ids) >= 5}
    found = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if owner.get(x.strip(WHITE).translate(ASCII_LOWER), i) == i]
        found[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def test_repeated_lines_stay_in_the_last_document(spark):
    docs = dict(enumerate(made_up_texts(60, seed=3)))
    # Columns with the names used inside stay as they are.
    rows = [(i, t, i, "a", "b") for i, t in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id int, row string, places string")
    out = drop_repeated_lines(frame)
    assert out.columns == [*frame.columns, "kept"]
    found = {r.doc_id: (r.kept.n_lines, r.kept.n_dropped, r.kept.text) for r in out.collect()}
    assert found == lines_kept(docs)
    assert sum(n for _, n, _ in found.values()) > 50


def test_repeated_lines_of_odd_rows(spark):
    schema = "doc_id long, text string, kept string"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []
    # Rows without a key come first, and rows that repeat the last key keep the line together.
    ids = [None, None, 1, 2, 7, 7]
    out = drop_repeated_lines(spark.createDataFrame([(i, LONG, "old") for i in ids], schema)).collect()
    assert sorted((r.doc_id or 0, r.kept.n_dropped) for r in out) == [(0, 1), (0, 1), (1, 1), (2, 1), (7, 0), (7, 0)]


def test_very_long_text_loses_every_second_line(spark):
    long = "\n".join(f"{LONG} {i}\nown {i}" for i in range(50_000))
    docs = spark.createDataFrame([(i, long) for i in range(5)], "doc_id long, text string")
    dropped = {r.doc_id: (r.kept.n_dropped, sha(r.kept.text)) for r in drop_repeated_lines(docs).collect()}
    assert dropped[4] == (0, sha(long))
    assert dropped[0] == (50_000, sha("\n".join(f"own {i}" for i in range(50_000))))


def test_later_batches_know_the_lines_of_earlier_ones(spark):
    runs = LineRuns()
    first = spark.createDataFrame([(i, f"{LONG} a") for i in range(5)], "doc_id long, text string")
    drop_repeated_lines(first, runs=runs)
    assert len(runs.levels) > 1 and all(len(level) <= runs.runs_per_level for level in runs.levels)
    later = spark.createDataFrame([(9, f"{LONG} a\nnew"), (10, f"{LONG} b")], "doc_id long, text string")
    kept = drop_repeated_lines(later, runs=LineRuns(runs.levels))
    assert {r.doc_id: r.kept.text for r in kept.collect()} == {9: "new", 10: f"{LONG} b"}


def test_rank_index_is_exact():
    rng = np.random.default_rng(5)
    for gaps in ([], [0], [7], np.ones(5000, int), rng.integers(0, 4000, 50_000), np.where(rng.random(3000) < 0.01, 10**7, 3)):
        offsets = np.append(0, np.cumsum(gaps)).astype(np.int64)
        index = RankIndex.fit(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex.fit(np.arange(0, 10**6, 10)).starts) == 1


def middle_last(i: int, text: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{i}")
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_goes_last(spark):
    texts = made_up_texts(60, seed=4) + ["a<P>b\nc", "<P", "<\n<P\n>\n", "é\r\n😀\n" * 30_000, "one line"]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fim string")
    out = fill_in_middle(frame)
    assert out.columns == frame.columns
    found = {r.doc_id: tuple(r.fim[f] for f in ("n", "form", "prefix_chars", "middle_chars", "text")) for r in out.collect()}
    assert found == {i: middle_last(i, t or "") for i, t in enumerate(texts)}
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle(frame.limit(0)).collect() == []
    no_key = spark.createDataFrame([(None, "a\nb\n")] * 2, "doc_id long, text string")
    assert fill_in_middle(no_key).distinct().count() == 1
    assert {r.fim.form for r in fill_in_middle(frame, percent=0).collect()} == {"plain"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_text_queries(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    kept = {r.doc_id: tuple(r)[1:] for r in queries.document_lines(spark, path).collect()}
    assert kept == {i: (n, dropped, sha(text)) for i, (n, dropped, text) in lines_kept(docs).items()}
    moved = {r.doc_id: tuple(r)[1:] for r in queries.middle_last_texts(spark, path).collect()}
    want = {i: middle_last(i, text or "") for i, text in docs.items()}
    assert moved == {i: (*w[:4], sha(w[4]), sha(docs[i] or "")) for i, w in want.items()}


def differences(rows: list[tuple]) -> Counter:
    """All divergences by whole-number arithmetic, one term at a time."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        lang, source, text = (value or "" for value in row)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = Counter()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= 3]
        groups = [g for g in counts if g[0] == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        q = shares(sum((counts[g] for g in groups), Counter()))
        p = {g: shares(counts[g]) for g in groups}
        for g in groups:
            pairs = [(h[1], sum((p[g][t] - p[h][t]) ** 2 // p[h][t] for t in kept)) for h in groups if h != g]
            terms = [(t, (p[g][t] - q[t]) ** 2 // q[t]) for t in kept if counts[g][t] and p[g][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, 200)):
                order = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out.update((*g, part, *item, rank) for rank, item in enumerate(order, 1))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_differences_are_exact(spark, data_root, folder, monkeypatch):
    # Small slices, so that skybands are merged and pair sums are added up.
    for name, value in {"SLICE_TERMS": 100, "MERGED_SLICES": 3, "SLICE_CELLS": 5000}.items():
        monkeypatch.setattr(divergence, name, value)
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet").select("lang", "source", "text").collect()
    found = Counter(tuple(r) for r in queries.source_differences(spark, path).collect())
    assert found == differences([tuple(r) for r in docs])


def test_source_differences_of_odd_rows(spark):
    rows = [("en", "a", "Tea tea Été"), ("en", "b", "tea été"), ("en", "c", None), ("en", None, "TEA 12"), (None, "a", ""), (None, "b", "x")]
    rows = rows * 2 + [("en", "a", "the " * 100_000)]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, n int, term int")
    assert Counter(tuple(r) for r in divergence.source_divergence(frame).collect()) == differences(rows)
    assert divergence.source_divergence(frame.limit(0)).collect() == []


def test_memory_for_counting_terms_does_not_follow_the_batch(monkeypatch):
    monkeypatch.setattr(divergence, "TEXT_BYTES", 100_000, raising=False)

    def counted(n: int) -> tuple[Counter, int]:
        texts = ["", "tea " * 50_000, *["the cat sat on the mat " * 50] * n, ""]
        batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "source": ["a"] * len(texts), "text": texts})
        found = Counter()
        tracemalloc.start()
        for part in divergence._counted(iter([batch, batch.slice(0, 0)])):
            for row in part.to_pylist():
                found.update({row["term"]: row["n"], (row["term"], "documents"): row["documents"]})
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found, peak

    few, many = counted(400), counted(8000)
    assert many[0]["the"] == 800_000 and many[0]["the", "documents"] == 8000
    assert many[0]["tea"] == 50_000 and many[0]["tea", "documents"] == 1
    assert many[1] < 2 * few[1]


def test_skyband_keeps_terms_with_few_ahead():
    rng = np.random.default_rng(2)
    for size in (1, 40, 3000):
        n, lang_n = rng.integers(1, 30, size), rng.integers(1, 60, size)
        terms = np.array([f"t{i:05}" for i in rng.permutation(size)], dtype=object)
        ahead = (n >= n[:, None]) & (lang_n <= lang_n[:, None]) & (terms <= terms[:, None])
        want = np.flatnonzero(ahead.sum(axis=1) - 1 < 20)
        assert sorted(divergence.skyband(n, lang_n, terms, 20)) == want.tolist()
