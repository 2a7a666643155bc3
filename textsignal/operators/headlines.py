"""Daily headline rows: validation, documents, word occurrences and the time split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.functions.dates import strict_date
from textsignal.functions.text import alnum_words, headline_text

# Training documents are dated before this day, test documents on or after it.
SPLIT_DAY = "2015-09-17"

DOC_KEY = ["edition", "day"]


def with_day(headlines: DataFrame) -> DataFrame:
    """Add ``day``: the row's date when it is a real YYYY-MM-DD date after trimming, else NULL."""
    return headlines.withColumn("day", strict_date(F.col("date")))


def valid_rows(headlines: DataFrame) -> DataFrame:
    """Distinct headline rows with a real date and a 0/1 label, labelled per document.

    A document is keyed by (edition, day); when several distinct rows share a key
    they form one document whose label is the smallest row label (``row_label`` is the row's own). Rows are
    hash-partitioned on the document key once, and both the de-duplication and the
    label window reuse that partitioning (one shuffle).
    """
    rows = with_day(headlines).where(F.col("day").isNotNull() & F.col("label").isin(0, 1))
    rows = rows.repartition(*DOC_KEY).dropDuplicates()
    doc = Window.partitionBy(*DOC_KEY)
    return rows.withColumns({"row_label": F.col("label"), "label": F.min("label").over(doc)})


def side_of(day: Column, split_day: str = SPLIT_DAY) -> Column:
    """'train' before the split day, 'test' on or after it."""
    return F.when(day < F.lit(split_day).cast("date"), "train").otherwise("test")


def documents(headlines: DataFrame, split_day: str = SPLIT_DAY) -> DataFrame:
    """One row per valid document: edition, day, label (smallest row label) and side."""
    rows = with_day(headlines).where(F.col("day").isNotNull() & F.col("label").isin(0, 1))
    docs = rows.groupBy(*DOC_KEY).agg(F.min("label").alias("label"))
    return docs.withColumn("side", side_of(F.col("day"), split_day))


def tokens(headlines: DataFrame, split_day: str = SPLIT_DAY, once: bool = False) -> DataFrame:
    """One row per word occurrence of every valid document: edition, day, label, row_label, side, word.

    Words come from top1 (twice) and top2..top25, lowercased and split on every
    character outside a-z and 0-9; empty tokens and the stray token ``b`` are dropped.
    A document with no word gives no row. With ``once``, a headline row gives each of its words once.
    """
    rows = valid_rows(headlines)
    words = alnum_words(headline_text())
    return rows.select(
        *DOC_KEY,
        "label",
        "row_label",
        side_of(F.col("day"), split_day).alias("side"),
        F.explode(F.array_distinct(words) if once else words).alias("word"),
    )


def train_tokens(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.where(F.col("side") == "train")


def test_tokens(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.where(F.col("side") == "test")
