"""SimHash near-duplicates: fingerprints, links between close fingerprints, and their groups.

A fingerprint holds one bit per position of the 64-bit shingle hashes: 1 where more than half of
the hashes have it set. Two documents are linked when their fingerprints differ in at most
``max_distance`` bits, and a group is whatever links connect.

Candidates come from the pigeonhole principle. With the 64 bits cut into ``max_distance + 3``
blocks, a linked pair has at least three equal blocks, so it meets under one of the keys made of
three blocks. Equal fingerprints are collapsed first, so exact copies cost nothing here.

A key that very many fingerprints share (the centre of a large family of near copies) would need
all pairs of its members. Those members meet in another way: two values at most ``d`` bits apart
have a value in between that is at most ``d / 2`` bits from both. Each member is sent to all
values that near, and linked to the smallest member that arrives there; the links are then few,
and connect exactly what all pairs would.

Tables here grow with the documents, even if they compress to little. Their joins are therefore
merge joins of shuffled rows, and none of them is gathered in the driver to be broadcast.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsignal.llm.components import connected_components
from textsignal.llm.tables import packed, stored

SEED = 42
#: Members of one key up to which comparing all pairs makes fewer rows than going by middles.
PAIRWISE_LIMIT = 512


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of the lower-cased (A-Z) text's word shingles, as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space. A text of fewer words than a
    shingle is hashed as a whole; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (
            digest(joined[a:b], SEED)
            for a, b in zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
        ),
        dtype="<u8",
        count=n,
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """``simhash`` as a column expression."""

    @F.pandas_udf(T.LongType())
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of_texts(text)


def block_masks(blocks: int, shared: int) -> list[int]:
    """Signed 64-bit masks that each keep ``shared`` of ``blocks`` nearly equal bit blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    sums = [sum(chosen) for chosen in combinations(single, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in sums]


def near_masks(distance: int) -> list[int]:
    """Signed 64-bit masks with at most ``distance`` bits set."""
    masks = [
        sum(1 << bit for bit in chosen)
        for k in range(distance + 1)
        for chosen in combinations(range(64), k)
    ]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_by_pairs(members: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Compare the members of each key with each other; a pair counts under its first key only."""
    differing = F.col("a").bitwiseXOR(F.col("b"))
    first = F.array_position(
        F.transform(F.lit(masks), lambda m: m.bitwiseAND(differing) == 0), F.lit(True)
    )
    left = members.select("part", "key", F.col("fp").alias("a"))
    right = members.select("part", "key", F.col("fp").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_distance)
    pairs = left.join(right.hint("merge"), ["part", "key"])
    return pairs.where(close & (first == F.col("part") + 1)).select("a", "b")


def _links_by_middles(members: DataFrame, max_distance: int) -> DataFrame:
    """Link each member to the smallest one that shares a value halfway between them."""
    reached = members.select(
        F.col("fp").alias("b"), F.explode(F.lit(near_masks(max_distance // 2))).alias("mask")
    ).select("b", F.col("b").bitwiseXOR(F.col("mask")).alias("middle"))
    smallest = reached.groupBy("middle").agg(F.min("b").alias("a"), F.max("b").alias("z")).where("a < z")
    return reached.join(smallest.hint("merge"), "middle").where("a < b").select("a", "b").distinct()


def close_links(
    prints: DataFrame, max_distance: int, pairwise_limit: int = PAIRWISE_LIMIT
) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one column ``fp`` without repeats. Every link joins two fingerprints
    within that distance. A close pair has a link of its own unless both share a key with more than
    ``pairwise_limit`` members; then other links connect the two.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that a middle is equally far from both ends")
    masks = block_masks(max_distance + 3, 3)
    keyed = prints.select("fp", F.posexplode(F.lit(masks)).alias("part", "mask")).select(
        "fp", "part", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = keyed.groupBy("part", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keyed.join(shared.hint("merge"), ["part", "key"]), "simhash_members")
    few = members.where(F.col("members") <= pairwise_limit)
    many = members.where(F.col("members") > pairwise_limit).select("fp").distinct()
    return _links_by_pairs(few, masks, max_distance).unionByName(_links_by_middles(many, max_distance))


def _grouped(docs: DataFrame, shingle: int, max_distance: int, text: str, key: str) -> DataFrame:
    """Per row of ``docs`` (id, fp, component_id, chosen).

    ``chosen`` marks the rows with the smallest id of their group and, of its fingerprints with that
    id, the smallest. It is null where the id or those of the whole group are null.
    """
    prints = stored(
        docs.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle).alias("fp")),
        "simhash_prints",
    )
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots.hint("merge"), distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    known = F.when(F.col("first_id").isNotNull(), F.struct("first_id", "fp"))
    groups = rooted.groupBy("root").agg(F.min(known).alias("first"))
    of_print = rooted.join(groups.hint("merge"), "root").select("fp", "first")
    return prints.join(of_print.hint("merge"), "fp").select(
        "id",
        "fp",
        F.col("first.first_id").alias("component_id"),
        ((F.col("id") == F.col("first.first_id")) & (F.col("fp") == F.col("first.fp"))).alias("chosen"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 5,
    max_distance: int = 4,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Per document its fingerprint and the smallest ``key`` of its group.

    Returns (``key``, fingerprint long, component_id). A null text counts as empty, and all
    documents without words share fingerprint 0. Repeated rows give repeated result rows. A null
    key is never chosen as a group's id unless the group has no other.
    """
    groups = _grouped(docs, shingle, max_distance, text, key)
    return groups.select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    max_distance: int = 4,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep one document of each group, the one with the smallest ``key``, with all its columns.

    Rows that repeat a key are told apart by their fingerprint, so each group keeps one row even if
    another group has the same key. Documents with a null key cannot be told apart and stay.
    """
    groups = _grouped(docs, shingle, max_distance, text, key).where("id IS NOT NULL")
    per_key = groups.groupBy("id").agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set(F.when(F.col("chosen"), F.col("fp")))).alias("chosen"),
    )
    dropped = stored(per_key.where("size(chosen) = 0").select("id"), "simhash_dropped")
    repeated = stored(
        per_key.where("size(chosen) > 0 AND rows > 1").select("id", F.explode("chosen").alias("fp")),
        "simhash_repeated",
    )
    held = packed(docs, F.col(key).alias("id"))
    single = held.join(dropped.unionByName(repeated.select("id")).hint("merge"), "id", "left_anti")
    first = (
        held.join(repeated.select("id"), "id", "left_semi")
        .withColumn("fp", fingerprint(F.col("row")[text], shingle))
        .join(repeated, ["id", "fp"], "left_semi")
        .dropDuplicates(["id", "fp"])
    )
    return single.select("row.*").unionByName(first.select("row.*"))
