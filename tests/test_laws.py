"""Laws of the upsert and ingest operators, on rows built here (including odd ones)."""

import datetime

from pyspark.sql import functions as F

from textsignal.functions.text import HEADLINE_SLOTS
from textsignal.operators.market import latest_bars, merge_bars
from textsignal.plans.ingest import split_headlines
from textsignal.sources.tables import PRICE_QUOTES_SCHEMA


def _bar(symbol, day, close, volume, fetched_hour):
    d = datetime.date(2022, 1, day)
    fetched = datetime.datetime(2022, 1, day, fetched_hour)
    return (symbol, d, 1.0, 2.0, 0.5, close, volume, fetched)


def test_upserts_ignore_batch_split_order_and_repeats(spark):
    rows = [
        _bar("AAA", 3, 10.0, 100, 20),
        _bar("AAA", 3, 11.0, 90, 22),  # a later fetch restates the bar
        _bar("AAA", 3, None, 50, 22),  # tied fetch time with a NULL close loses
        _bar("AAA", 4, None, 70, 20),  # the latest fetch wins even with NULL prices
        _bar("BBB", 3, 5.0, 10, 20),
        _bar("BBB", 3, 5.0, 10, 20),  # an identical repeat
    ]
    full = spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA)
    expected = sorted(latest_bars(full).collect())
    empty = spark.createDataFrame([], PRICE_QUOTES_SCHEMA)
    first = spark.createDataFrame(rows[3:], PRICE_QUOTES_SCHEMA)
    second = spark.createDataFrame(rows[:3], PRICE_QUOTES_SCHEMA)
    in_order = merge_bars(merge_bars(empty, second), first)
    reversed_order = merge_bars(merge_bars(empty, first), second)
    twice = merge_bars(in_order, first)
    for table in (in_order, reversed_order, twice):
        assert sorted(table.collect()) == expected
    got = {(r["symbol"], r["trade_date"].day): (r["close"], r["volume"]) for r in expected}
    assert got == {("AAA", 3): (11.0, 90), ("AAA", 4): (None, 70), ("BBB", 3): (5.0, 10)}


def test_headline_split_sends_each_distinct_row_to_one_side(spark):
    schema = "edition string, date string, label int, " + ", ".join(f"{c} string" for c in HEADLINE_SLOTS)
    # Invented rows: valid, padded date, impossible date, wrong separators, bad label, both bad, repeat.
    raw = [
        ("E", "2016-01-04", 1),
        ("E", " 2016-01-05\t", 0),
        ("E", "2016-02-30", 1),
        ("E", "2016/01/06", 0),
        ("E", "2016-01-07", None),
        ("E", "", None),
        ("E", "2016-01-04", 1),
    ]
    df = spark.createDataFrame([(e, d, lab, "b'x'", *([None] * 24)) for e, d, lab in raw], schema)
    clean, rejected = split_headlines(df)
    assert sorted(str(r["day"]) for r in clean.collect()) == ["2016-01-04", "2016-01-05"]
    reasons = sorted((r["date"], r["reason"]) for r in rejected.collect())
    assert reasons == [
        ("", "bad_date"),
        ("2016-01-07", "bad_label"),
        ("2016-02-30", "bad_date"),
        ("2016/01/06", "bad_date"),
    ]
    assert clean.count() + rejected.count() == df.distinct().count()
    assert clean.where(F.col("top1") != "b'x'").count() == 0
