"""A distributed, split-block Bloom filter for approximate semi joins.

The filter is built with DataFrame aggregates and probed with one equi-join. Every key maps to one
512-bit block of eight longs and sets the same number of bits in each of them, so a key is eight
masks made of shifts (Bloom 1970; blocks after Putze, Sanders and Singler 2007). No false
negatives; the false-positive rate depends on the bits per key.

A standard filter for ``n`` keys at rate ``p`` needs ``-n ln p / (ln 2)^2`` bits and ``ln 2`` times
bits-per-key hashes. Blocks load unevenly, so this layout takes twice those bits and about three
quarters of those hashes, which keeps the expected rate under ``p``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 8
WORD_BITS = 64
BLOCK_BITS = BLOCK_WORDS * WORD_BITS


@dataclass(frozen=True)
class BloomSpec:
    """Number of blocks, and of bits that a key sets in each word of its block."""

    blocks: int
    bits_per_word: int
    seed: int = 17

    @staticmethod
    def for_keys(n: int, fpp: float = 1e-9, seed: int = 17) -> "BloomSpec":
        per_key = -math.log(fpp) / math.log(2) ** 2
        hashes = 0.75 * math.log(2) * per_key
        return BloomSpec(
            blocks=math.ceil(2 * per_key * max(n, 1) / BLOCK_BITS),
            bits_per_word=math.ceil(hashes / BLOCK_WORDS),
            seed=seed,
        )


def _block(key: Column, spec: BloomSpec) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(spec.seed)), F.lit(spec.blocks))


def _masks(key: Column, spec: BloomSpec) -> list[Column]:
    """The bits of a key in each word of its block.

    Every bit position is its own six-bit slice of one of a few independent 64-bit hashes.
    """
    per_hash = 10
    one = F.lit(1).cast("long")
    bits = []
    for i in range(BLOCK_WORDS * spec.bits_per_word):
        hashed = F.xxhash64(key, F.lit(spec.seed + 1 + i // per_hash))
        place = F.shiftright(hashed, 6 * (i % per_hash)).bitwiseAND(F.lit(WORD_BITS - 1))
        bits.append(F.call_function("shiftleft", one, place.cast("int")))
    return [reduce(Column.bitwiseOR, bits[w::BLOCK_WORDS]) for w in range(BLOCK_WORDS)]


def build(keys: DataFrame, key: str, spec: BloomSpec) -> DataFrame:
    """The filter: one row per used block, (block, w0..w7) with the OR of its keys' masks."""
    masks = _masks(F.col(key), spec)
    return keys.groupBy(_block(F.col(key), spec).alias("block")).agg(
        *[F.bit_or(mask).alias(f"w{w}") for w, mask in enumerate(masks)]
    )


def might_contain(df: DataFrame, key: str, bloom: DataFrame, spec: BloomSpec) -> DataFrame:
    """Rows of ``df`` whose key passes the filter (every member passes)."""
    joined = df.withColumn("_block", _block(F.col(key), spec)).join(
        bloom.withColumnRenamed("block", "_block"), "_block"
    )
    tests = [F.col(f"w{w}").bitwiseAND(m) == m for w, m in enumerate(_masks(F.col(key), spec))]
    return joined.where(reduce(Column.__and__, tests)).select(*df.columns)
