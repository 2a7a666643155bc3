"""Near duplicates, benchmark passages and vector search against brute force."""

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from textsignal.llm import decontamination, simhash, topk
from textsignal.llm.components import connected_components


def _lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def _fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"wörd{i}" for i in range(300)]
    rows = []
    for family in range(12):
        base = rng.choices(words, k=300)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "One", "ONE", "a b c", rows[0], rows[0].upper()]
    return list(enumerate(rows))


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, shingle=4).collect()}
    prints = {i: _fingerprint(t) for i, t in texts}
    want = _groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == want
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.limit(3)), shingle=4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_groups_need_no_broadcast_table(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = sorted(simhash.near_duplicate_groups(docs, shingle=4).collect())
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        assert sorted(simhash.near_duplicate_groups(docs, shingle=4).collect()) == want
    finally:
        spark.conf.set(limit, before)


def test_ids_of_dropped_copies_are_not_broadcast(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs, shingle=4)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_a_repeated_key_keeps_each_of_its_unique_texts(spark):
    a, b = "river stone light window garden", "paper morning silver market quiet"
    rows = [(3, a), (5, a), (5, b), (5, b), (7, a), (8, "one"), (8, "two"), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs, shingle=4)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [(3, a), (5, b), (8, "one"), (8, "two"), (None, b)])
    )


def test_crowded_keys_connect_the_same_fingerprints(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(60):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 3)):
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    by_pairs = connected_components(simhash.close_links(prints, 4))
    by_middles = connected_components(simhash.close_links(prints, 4, pairwise_limit=2))
    assert set(by_pairs.collect()) == set(by_middles.collect())


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    links += [(7, 7), (3, 2), (3, 2), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert {r.node: r.root for r in found.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _passages(docs, items, n):
    windows = {}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - n + 1) if words and item is not None else 0):
            windows.setdefault(tuple(words[at : at + n]), set()).add(str(item))
    for doc, text in docs:
        words, hit, held = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    held |= owners
        yield doc, len(words), len(hit), sorted(held)


def _longest(words, items, n):
    """Matches of at least n words that can't grow and lie in no other one."""
    found = set()
    for item in items:
        for a, b in itertools.product(range(len(words)), range(len(item))):
            size = 0
            while a + size < len(words) and b + size < len(item) and words[a + size] == item[b + size]:
                size += 1
            if size >= n:
                found.add((a, size))
    return sorted((a, s) for a, s in found if not any((c, t) != (a, s) and c <= a and a + s <= c + t for c, t in found))


def test_passages_are_the_longest_matches_and_name_their_place(spark):
    rng = random.Random(4)
    draw = lambda k: rng.choices("the a of go".split(), k=k)
    items = {f"i{n}": draw(rng.randint(5, 30)) for n in range(9)} | {"copy": ["the"] * 40}
    texts = [draw(rng.randint(0, 60)) for _ in range(40)] + [["x", *items["i3"], *items["i4"], "y"], ["the"] * 90]
    docs = spark.createDataFrame([(i, " ".join(t), "old") for i, t in enumerate(texts)], "doc_id int, text string, benchmark string")
    rows = [(i, " ".join(t)) for i, t in items.items()]
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(rows, "item_id string, text string"), 5)
    for row in found.collect():
        words, passages = texts[row.doc_id], row.benchmark.passages
        assert [(p.start, p.length) for p in passages] == _longest(words, items.values(), 5)
        for p in passages:
            assert items[p["item"]][p.item_start : p.item_start + p.length] == words[p.start : p.start + p.length]


@pytest.mark.parametrize("batch", [1 << 24, 40])
def test_benchmark_matches_equal_brute_force(spark, monkeypatch, batch):
    monkeypatch.setattr(decontamination, "ITEM_BATCH", batch)
    rng = random.Random(9)
    draw = lambda k: " ".join(rng.choices("the a of Ünd x1 go".split(), k=k))
    items = [(i, draw(rng.randint(3, 12))) for i in range(12)] + [(50, "zig"), (51, ""), (52, None), (None, "go")]
    docs = [(i, draw(rng.randint(0, 80))) for i in range(60)] + [(98, None), (99, "ZIG-zag, zig!")]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        min_words=5,
    )
    rows = found.select("doc_id", "benchmark.n_words", "benchmark.n_hit", "benchmark.items").collect()
    assert sorted(map(tuple, rows)) == sorted(_passages(docs, items, 5))


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 50)
    monkeypatch.setattr(topk, "BLOCK", 8)
    monkeypatch.setattr(topk, "QUERIES", 4)
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) / 4 for _ in range(5)]) for i in range(200)]
    rows += [(300, None), (301, [None] * 5), (302, [float("nan")] * 5), (303, [float("inf")] * 5), (None, [1.0] * 5)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>").select(
        "id", topk.quantised(F.col("v"), 8).alias("weights")
    )
    found = topk.exact_top_k(vectors, F.col("id") % 20 == 0, 6).collect()
    whole = {i: [int(8 * x // 1) for x in v] for i, v in rows[:200]}
    want = set()
    for q in range(0, 200, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:6])}
    assert set(map(tuple, found)) == want
