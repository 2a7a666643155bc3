"""The move report: one row per daily topic document, bounded term and mover lists."""

from pyspark.sql import functions as F

from textsignal.functions.text import ENGLISH_STOP_WORDS, word_tokens
from textsignal.plans import reports
from textsignal.operators import threads as th
from textsignal.sources.tables import read_table


def test_move_rationale_rows_and_lists(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = reports.move_rationale(spark, folder)
    corpus = th.topic_corpus(read_table(spark, folder, "forum_posts"))
    assert report.count() == corpus.count()
    rows = report.join(
        corpus.select("date_stock", "move", word_tokens(F.col("comment")).alias("tokens")),
        ["date_stock", "move"],
    ).collect()
    for r in rows:
        terms = r["key_terms"] or []
        assert len(terms) <= 5 and len(set(terms)) == len(terms)
        assert set(terms) <= set(r["tokens"]) and not set(terms) & set(ENGLISH_STOP_WORDS)
        assert r["label"] == (1 if r["move"] > 0 else 0)
        assert r["movers"] is None or len(r["movers"]) <= 3
    one_day = rows[0]["date_stock"].isoformat()
    assert reports.move_rationale(spark, folder, days=[one_day]).count() >= 1


def test_terms_speak_for_the_direction_of_the_day(spark):
    """Made-up counts: 'rally' belongs to up days, 'fear' to down days and 'index' to both."""
    rows = [(d, d % 2, w, n) for d in range(6) for w, n in [("rally" if d % 2 else "fear", 2), ("index", 3)]]
    counts = spark.createDataFrame(rows + [(1, 1, "fear", 1)], "day int, label int, term string, n int")
    docs = counts.select("day", "label").distinct()
    found = reports.telling_terms(counts.drop("label"), docs, ["day"]).collect()
    for row in found:
        assert row.key_terms[0] == ("rally" if row.day % 2 else "fear")
        assert ("fear" if row.day % 2 else "rally") not in row.key_terms
    assert len(found) == 6
