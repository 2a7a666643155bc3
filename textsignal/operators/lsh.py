"""Approximate nearest-document search by MinHash locality-sensitive hashing.

Each word-id set gets ``bands * rows`` MinHash values (Broder 1997), from
hash functions ``(a x + b) mod p`` drawn with a fixed seed, all computed as
column expressions. Documents that agree on all ``rows`` values of some band
become candidates; every candidate pair is scored with its exact Jaccard similarity,
and each test document keeps its best candidate. Documents meet in the cells of a grid,
where candidates are found and scored at once, so that no candidate pair is shuffled and
a crowded bucket is spread over the grid. A pair of similarity J is a candidate with probability
1 - (1 - J^rows)^bands: with 100 bands of 5 rows, 0.96 at J = 0.5, 0.03 at J = 0.2.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsignal.operators.similarity import CELL_PAIRS, grid, grid_blocks

MERSENNE_PRIME = (1 << 31) - 1
DOC = ["edition", "day"]


def minhash_params(count: int, seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(1, MERSENNE_PRIME), rng.randrange(0, MERSENNE_PRIME)) for _ in range(count)]


def minhash_signature(count: int, seed: int):
    """A pandas UDF: array of word ids -> array of ``count`` MinHash values.

    Vectorised with numpy over each Arrow batch of documents: one
    (hashes x ids) product per document, minimum over ids.
    """
    params = np.array(minhash_params(count, seed), dtype=np.int64)
    a, b = params[:, 0:1], params[:, 1:2]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(ids: pd.Series) -> pd.Series:
        out = []
        for values in ids:
            x = np.asarray(values, dtype=np.int64)[None, :]
            out.append(((a * x + b) % MERSENNE_PRIME).min(axis=1))
        return pd.Series(out)

    return signature


def band_buckets(signature: str, bands: int, rows: int) -> F.Column:
    """Array of buckets, one per band: the hash of the band and its ``rows`` MinHash values."""
    mins = F.col(signature)
    band_ids = F.sequence(F.lit(0), F.lit(bands - 1))
    return F.transform(band_ids, lambda i: F.xxhash64(i, F.slice(mins, i * rows + 1, rows)))


def _best_candidates(test: pa.Table, train: pa.Table) -> pa.Table:
    """Per test document of a cell, the most similar training document that shares a bucket."""
    # In this order, the first of equally similar documents is the one to keep.
    train = train.sort_by([("train_day", "ascending"), ("train_edition", "ascending")])
    a, b = test["a"].combine_chunks(), train["b"].combine_chunks()
    size_a, size_b = a.value_lengths().to_numpy(), b.value_lengths().to_numpy()
    ids_a, ids_b = a.flatten().to_numpy(), b.flatten().to_numpy()
    edges, starts = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    buckets = train["buckets"].combine_chunks()
    doc = np.repeat(np.arange(len(train)), buckets.value_lengths().to_numpy())
    buckets = buckets.flatten().to_numpy()
    order = np.argsort(buckets, kind="stable")
    buckets, doc = buckets[order], doc[order]
    wanted = test["buckets"].combine_chunks().flatten().to_numpy().reshape(len(test), -1)
    own = np.zeros(max(ids_a.max(initial=0), ids_b.max(initial=0)) + 1, dtype=np.int32)
    rows, found, scores = [], [], []
    for i in range(len(test)):
        first, last = (np.searchsorted(buckets, wanted[i], side) for side in ("left", "right"))
        parts = [doc[x:y] for x, y in zip(first.tolist(), last.tolist()) if x < y]
        if not parts:
            continue
        near = np.unique(np.concatenate(parts))
        sizes = size_b[near]
        ends = np.cumsum(sizes)
        at = np.repeat(starts[near] - (ends - sizes), sizes) + np.arange(ends[-1])
        mine = ids_a[edges[i] : edges[i] + size_a[i]]
        own[mine] = 1
        common = np.add.reduceat(own[ids_b[at]], ends - sizes)
        own[mine] = 0
        jaccard = common / (size_a[i] + sizes - common)
        best = int(jaccard.argmax())
        rows.append(i)
        found.append(near[best])
        scores.append(jaccard[best])
    pairs = test.select(DOC).take(pa.array(rows, pa.int64()))
    for name in ("train_edition", "train_day"):
        pairs = pairs.append_column(name, train[name].take(pa.array(found, pa.int64())))
    return pairs.append_column("jaccard", pa.array(scores, pa.float64()))


def nearest_candidates(sets: DataFrame, bands: int = 100, rows: int = 5, seed: int = 7) -> DataFrame:
    """Per test document, the best training document among its LSH candidates.

    Output: edition, day, train_edition, train_day, jaccard (exact for that pair);
    ties go to the earliest training day, then the smallest edition. ``sets`` is read
    more than once, so it should be a stored table.
    """
    signed = sets.withColumn("sig", minhash_signature(bands * rows, seed)(F.col("ids")))
    keyed = signed.withColumn("buckets", band_buckets("sig", bands, rows)).drop("sig")
    test, train = grid(keyed, *grid_blocks(sets, *CELL_PAIRS), "buckets")
    schema = T.StructType([*(test.schema[c] for c in DOC), train.schema["train_edition"], train.schema["train_day"]])
    best = (
        test.groupBy("cell")
        .cogroup(train.groupBy("cell"))
        .applyInArrow(_best_candidates, schema.add("jaccard", "double"))
        .groupBy(*DOC)
        .agg(F.min(F.struct((-F.col("jaccard")).alias("neg"), "train_day", "train_edition")).alias("m"))
    )
    return best.select(
        *DOC,
        F.col("m.train_edition").alias("train_edition"),
        F.col("m.train_day").alias("train_day"),
        (-F.col("m.neg")).alias("jaccard"),
    )
