"""Seeded hashes for reproducible, partitioning-independent splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4_294_967_296


def seeded_unit(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit integer (bigint).

    Dates are written YYYY-MM-DD. The value depends only on seed and key, so a split
    built on it ignores partitioning and row order and keeps equal keys together.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_side(key: Column, seed: int = 42, train_weight: float = 0.7) -> Column:
    """'train' when the seeded unit is below ``train_weight * 2^32``, else 'test'."""
    return F.when(seeded_unit(key, seed) < F.lit(train_weight * TWO_POW_32), "train").otherwise(
        "test"
    )


def fold_of(key: Column, folds: int = 3, seed: int = 42) -> Column:
    """Cross-validation fold: the seeded unit modulo ``folds``."""
    return (seeded_unit(key, seed) % folds).cast("int")
