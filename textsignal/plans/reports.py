"""Explanatory reports joining forum text with price moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.operators import features as ft
from textsignal.operators import market as mk
from textsignal.operators import threads as th
from textsignal.operators.term_bayes import fit_term_bayes
from textsignal.session import written
from textsignal.sources.tables import read_table

DOC_KEY = ["date_stock", "move"]


def telling_terms(counts: DataFrame, docs: DataFrame, key: Sequence[str], k: int = 5) -> DataFrame:
    """Per document, up to ``k`` terms that speak most for the direction of its own move.

    ``counts`` has (key..., term, n) and ``docs`` (key..., label). A term's pull is the log of its
    share of the words of up days over that of down days. A document's terms are ranked by pull
    times occurrences, towards its label; terms of one document alone, or that pull the other way,
    are left out. Ties go to the smaller term.
    """
    group = F.lit("all").alias("group")
    model = fit_term_bayes(docs.select("*", group), counts.select("*", group), ["group", *key], ["group"])
    per_token = model.groups.select("per_token").scalar()
    pulls = model.terms.select("term", (F.col("ratio") - per_token).alias("pull"))
    towards = F.when(F.col("label") == 1, F.col("pull")).otherwise(-F.col("pull"))
    weighted = counts.join(pulls, "term").join(docs.select(*key, "label"), list(key))
    weighted = weighted.withColumn("weight", F.col("n") * towards).where("weight > 0")
    in_doc = Window.partitionBy(*key).orderBy(F.desc("weight"), "term")
    top = weighted.withColumn("r", F.row_number().over(in_doc)).where(F.col("r") <= k)
    return top.groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "term"))), lambda s: s["term"]).alias(
            "key_terms"
        )
    )


def top_movers(quotes: DataFrame, k: int = 3) -> DataFrame:
    """Per trading day, the ``k`` symbols with the largest absolute percent change."""
    changes = mk.price_changes(mk.latest_bars(quotes)).where(F.col("change_pct").isNotNull())
    by_day = Window.partitionBy("trade_date").orderBy(F.desc(F.abs("change_pct")), "symbol")
    top = changes.withColumn("r", F.row_number().over(by_day)).where(F.col("r") <= k)
    text = F.format_string("%s %+.2f%%", F.col("symbol"), F.col("change_pct"))
    return top.groupBy("trade_date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", text.alias("t")))), lambda s: s["t"]).alias(
            "movers"
        )
    )


def move_rationale(spark: SparkSession, folder: str, days: Sequence[str] | None = None) -> DataFrame:
    """Why the index rose or fell: the day's forum terms that speak for it, and its biggest movers.

    One row per daily topic document (optionally only the given days): the move,
    its up/down label, the five terms of that day's index-thread comments that are
    most typical of days with the same label, and the three symbols that moved most.
    """
    rows = th.unique_topic_rows(read_table(spark, folder, "forum_posts"))
    docs = rows.select(*DOC_KEY).distinct().withColumn("label", th.direction_label(F.col("move")))
    terms = telling_terms(written(ft.document_terms(rows, DOC_KEY), "term_counts"), docs, DOC_KEY)
    movers = top_movers(read_table(spark, folder, "price_quotes")).withColumnRenamed(
        "trade_date", "date_stock"
    )
    report = docs.select(*DOC_KEY, "label").join(terms, DOC_KEY, "left").join(movers, "date_stock", "left")
    if days:
        report = report.where(F.col("date_stock").isin([F.lit(d).cast("date") for d in days]))
    return report.select(*DOC_KEY, "label", "key_terms", "movers")
