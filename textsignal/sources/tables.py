"""The input tables: names, schemas and a Parquet reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from textsignal.functions.text import HEADLINE_SLOTS

FORUM_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("_c0", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("time_key", T.StringType()),
        T.StructField("sp500", T.DoubleType()),
        T.StructField("tesla", T.DoubleType()),
    ]
)

HEADLINE_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("edition", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("label", T.IntegerType()),
        *[T.StructField(slot, T.StringType()) for slot in HEADLINE_SLOTS],
    ]
)

PRICE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INDEX_QUOTES_SCHEMA = T.StructType([f for f in PRICE_QUOTES_SCHEMA if f.name != "symbol"])

TWEETS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user_handle", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_of", T.LongType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

SENTIMENT_WORDS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("polarity", T.StringType())]
)

TOPIC_KEYWORDS_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("keyword", T.StringType())]
)

SCHEMAS = {
    "forum_posts": FORUM_POSTS_SCHEMA,
    "headline_days": HEADLINE_DAYS_SCHEMA,
    "price_quotes": PRICE_QUOTES_SCHEMA,
    "index_quotes": INDEX_QUOTES_SCHEMA,
    "tweets": TWEETS_SCHEMA,
    "sentiment_words": SENTIMENT_WORDS_SCHEMA,
    "topic_keywords": TOPIC_KEYWORDS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``.

    Parquet keeps the schema, so column pruning and filter pushdown reach the scan.
    """
    return spark.read.parquet(table_path(folder, name))
