"""Rows that are rare in the tables: folder tables, line breaks, repeated rows, odd white space."""

import datetime
import tempfile

import pytest

from textsignal.operators import threads
from textsignal.plans import headlines, market
from textsignal.sources.csv_io import read_headline_csv
from textsignal.sources.tables import HEADLINE_DAYS_SCHEMA, PRICE_QUOTES_SCHEMA
from textsignal.streaming import jobs


@pytest.mark.parametrize(
    "table, query",
    [
        ("forum_posts", jobs.forum_stream_ingest),
        ("tweets", jobs.tweet_stream_daily_counts),
        ("forum_posts", jobs.forum_stream_topic_corpus),
        ("headline_days", jobs.headline_stream_scoring),
    ],
)
def test_streams_read_tables_stored_as_part_files(spark, data_root, table, query):
    parts = tempfile.mkdtemp(prefix="textsignal-parts-")
    source = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    source.repartition(3).write.parquet(f"{parts}/{table}.parquet")
    from_parts, from_file = query(spark, parts), query(spark, f"{data_root}/sf0.001")
    assert from_parts.count() > 0
    assert sorted(map(str, from_parts.collect())) == sorted(map(str, from_file.collect()))


def _headline(edition, day, label, text):
    return (edition, day, label, text, *[None] * 24)


def test_headlines_keep_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="textsignal-csv-") + "/headlines"
    row = _headline("ED1", "2015-01-05", 1, "first line\nsecond, \"quoted\" line")
    df = spark.createDataFrame([row], HEADLINE_DAYS_SCHEMA)
    df.write.option("header", True).option("escape", '"').csv(folder)
    assert [tuple(r) for r in read_headline_csv(spark, folder).collect()] == [row]


def test_words_keep_the_label_of_their_row(spark):
    folder = tempfile.mkdtemp(prefix="textsignal-labels-")
    rows = [_headline("ED1", "2015-01-05", 1, "up"), _headline("ED1", "2015-01-05", 0, "down")]
    spark.createDataFrame(rows, HEADLINE_DAYS_SCHEMA).write.parquet(f"{folder}/headline_days.parquet")
    found = {(r.word, r.label) for r in headlines.tokenize(spark, folder).collect()}
    assert found == {("up", 1), ("down", 0)}


def test_keywords_lose_all_surrounding_space(spark):
    posts = spark.createDataFrame([("t1", "Why ABC fell")], "id string, title string")
    keywords = spark.createDataFrame([(" ABC", "abc\t\n")], "topic string, keyword string")
    assert [tuple(r) for r in threads.topic_thread_ids(posts, keywords).collect()] == [("ABC", "t1")]


def test_price_table_keeps_bars_without_a_fetch_time(spark):
    folder = tempfile.mkdtemp(prefix="textsignal-prices-")
    day, at = datetime.date(2022, 5, 4), datetime.datetime(2022, 5, 5)
    bars = [("A", None), ("B", at), ("B", None), ("C", at + datetime.timedelta(days=1))]
    rows = [(symbol, day, 1.0, 1.0, 1.0, 1.0, 1, fetched) for symbol, fetched in bars]
    spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA).write.parquet(f"{folder}/price_quotes.parquet")
    found = market.price_quote_upsert(spark, folder).collect()
    assert sorted((r.symbol, r.fetched_at) for r in found) == [("A", None), ("B", at), bars[-1]]
