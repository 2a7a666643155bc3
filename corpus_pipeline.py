"""Prepare a training corpus: filter, de-duplicate, decontaminate, redact and mix documents.

Each stage takes the documents that the one before it kept, and all but the last return the same
columns. Stages are written out in between, so a failure repeats one stage and not all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm import decontamination, mixing, secret_scan, simhash, toxicity
from textsignal.llm.tables import stored
from textsignal.sources.tables import read_table

#: Documents at least this likely to be toxic go.
TOXIC_FROM = 0.3
SHINGLE_WORDS = 4
DIFFERING_BITS = 4
BENCHMARK_WORDS = 10
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove toxic documents, by a classifier learned from the labelled ones."""
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, DIFFERING_BITS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that share a passage with a benchmark item."""
    items = read_table(spark, folder, "benchmark")
    return decontamination.drop_contaminated(docs, items, BENCHMARK_WORDS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace keys, passwords and random strings in the texts; every document stays."""
    ratios = secret_scan.fit_randomness(secret_scan.labelled_tokens(docs))
    clean = secret_scan.redact_secrets(docs, ratios)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the weighted mix takes, with how often it repeats them.

    Columns called ``mix`` or ``repeats`` give way to the new column ``repeats``.
    """
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS).where("mix.repeats > 0")
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("mix", "repeats")]
    return mixed.select(*kept, F.col("mix.repeats").alias("repeats"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
