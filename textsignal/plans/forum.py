"""Forum queries: threads about the index, cleaned rows and labelled daily documents.

They read ``forum_posts``: one row per thread post or comment, with the thread id,
the title (set on the thread's own row), the comment, the time and the index's
percent move of that UTC day already attached. Re-exported copies of a row share
its ``_c0`` and count once.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions.dates import utc_date
from textsignal.functions.text import strip_punctuation as strip, word_tokens
from textsignal.operators import threads as th
from textsignal.operators.bloom import BloomSpec, build, might_contain
from textsignal.session import run_dir
from textsignal.sources.tables import read_table

DEFAULT_DAY = "2022-05-04"


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forum_posts")


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a title, flagged when the title names the index (SP500 or S&P500, any case)."""
    return th.keyword_flags(_posts(spark, folder))


def direction_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's up/down label from its index move (flat is down, missing is NULL)."""
    rows = th.distinct_posts(_posts(spark, folder).select("_c0", "sp500"))
    return rows.select("_c0", "sp500", th.direction_label(F.col("sp500")).alias("label"))


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a comment, a usable move and a time; trading day and lowercased comment."""
    return th.clean_posts(_posts(spark, folder))


def thread_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct row of a thread whose title names the index."""
    posts = _posts(spark, folder)
    return th.distinct_posts(th.thread_rows(posts, th.matching_thread_ids(posts)))


def daily_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercased comments of index threads joined per day and move, in time order."""
    rows = th.topic_rows(_posts(spark, folder), strip=False)
    return th.daily_documents(rows)


def topic_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled, punctuation-stripped daily documents of the index threads."""
    return th.topic_corpus(_posts(spark, folder))


def write_topic_corpus(posts: DataFrame, path: str) -> DataFrame:
    """Build the labelled daily documents, write them as a Parquet table and return it read back."""
    th.topic_corpus(posts).write.mode("errorifexists").parquet(path)
    return posts.sparkSession.read.parquet(path)


def post_topic_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole topic-corpus job: daily documents written as a table below the work folder."""
    out = run_dir(spark, "post_topic_corpus")
    return write_topic_corpus(_posts(spark, folder), f"{out}/daily_documents")


def day_lookup(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The topic documents of one day."""
    return topic_corpus(spark, folder).where(F.col("date_stock") == F.lit(day).cast("date"))


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n export rows with the smallest ``_c0``."""
    return _posts(spark, folder).orderBy("_c0").limit(n)


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    """Row number and comment of every distinct row that has one."""
    rows = _posts(spark, folder).where(F.col("comment").isNotNull())
    return th.distinct_posts(rows.select("_c0", "comment"))


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with ! and double quotes as spaces and other ASCII punctuation (but `) deleted."""
    rows = _comments(spark, folder)
    return rows.select("_c0", strip(F.col("comment")).alias("clean"))


def regex_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Comments lowercased and split on runs of non-word characters."""
    rows = _comments(spark, folder)
    return rows.select("_c0", word_tokens(F.col("comment")).alias("tokens"))


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Comment tokens without MLlib's default English stop words, order and repeats kept."""
    tokens = regex_tokens(spark, folder)
    remover = StopWordsRemover(inputCol="tokens", outputCol="words")
    return remover.transform(tokens).select("_c0", "words")


def topic_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Threads matched to each topic of the keyword table, with their row counts."""
    return th.topic_threads(_posts(spark, folder), read_table(spark, folder, "topic_keywords"))


def topic_daily_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and day, rows and distinct threads of the matching threads."""
    return th.topic_daily_mentions(
        _posts(spark, folder), read_table(spark, folder, "topic_keywords")
    )


def post_table(spark: SparkSession, folder: str) -> DataFrame:
    """Forum rows and short posts as one table of source, post id, title, text and time."""
    posts = _posts(spark, folder).select("_c0", "id", "title", "comment", "timestamp")
    forum = th.distinct_posts(posts).select(
        F.lit("forum").alias("source"),
        F.col("id").alias("post_id"),
        "title",
        "comment",
        F.col("timestamp").alias("ts"),
    )
    tweets = read_table(spark, folder, "tweets").select("tweet_id", "text", "created_at").distinct()
    short = tweets.select(
        F.lit("tweet").alias("source"),
        F.col("tweet_id").cast("string").alias("post_id"),
        F.lit(None).cast("string").alias("title"),
        F.col("text").alias("comment"),
        F.col("created_at").alias("ts"),
    )
    return forum.unionByName(short)


def posts_by_day(posts: DataFrame) -> DataFrame:
    """Row number, thread and UTC day of every distinct dated row."""
    dated = posts.where(F.col("timestamp").isNotNull())
    return th.distinct_posts(
        dated.select("_c0", "id", utc_date(F.col("timestamp")).alias("date_stock"))
    )


def bloom_thread_filter(spark: SparkSession, folder: str, fpp: float = 1e-9) -> DataFrame:
    """Rows of threads passing a Bloom filter of the index-matching thread ids."""
    posts = _posts(spark, folder)
    ids = th.matching_thread_ids(posts)
    spec = BloomSpec.for_keys(ids.count(), fpp)
    return th.distinct_posts(might_contain(posts, "id", build(ids, "id", spec), spec))
