"""Stream jobs: files arrive over several runs; stops and restarts neither lose nor double rows."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from textsignal.operators import headlines as hl
from textsignal.operators import lexicon as lx
from textsignal.operators import threads as th
from textsignal.sources.tables import (
    FORUM_POSTS_SCHEMA,
    HEADLINE_DAYS_SCHEMA,
    TWEETS_SCHEMA,
    read_table,
)
from textsignal.streaming import jobs
from textsignal.streaming.common import file_stream, run_to_end


def _stage(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, one after another, plus a file repeating the first part."""
    os.makedirs(folder, exist_ok=True)
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    df.where(bucket == 0).coalesce(1).write.parquet(f"{folder}/part{parts}_repeat")
    return paths + [f"{folder}/part{parts}_repeat"]


def _arrive(staged, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for path in staged[:upto]:
        name = os.path.basename(path)
        target = f"{inbox}/{name}.parquet"
        if not os.path.exists(target):
            src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            os.link(f"{path}/{src}", target)


def _in_two_runs(spark, df, key, start, finish_cols):
    root = tempfile.mkdtemp(prefix="stream-test-")
    staged = _stage(df, f"{root}/staged", 3, key)
    inbox = f"{root}/inbox"
    _arrive(staged, inbox, 2)
    start(inbox, root)
    _arrive(staged, inbox, len(staged))
    return start(inbox, root)


def test_forum_ingest_restarts_without_loss_or_doubles(spark, data_root):
    posts = read_table(spark, f"{data_root}/sf0.001", "forum_posts")

    def start(inbox, root):
        stream = file_stream(spark, inbox, FORUM_POSTS_SCHEMA, max_files_per_trigger=1)
        run_to_end(jobs.start_forum_ingest(stream, f"{root}/table", f"{root}/ckpt"))
        return spark.read.parquet(f"{root}/table")

    table = _in_two_runs(spark, posts, "_c0", start, None)
    cols = posts.columns
    assert rows_of_spark(table, cols) == rows_of_spark(th.distinct_posts(posts), cols)


def test_tweet_counts_restart_without_double_counting(spark, data_root):
    tweets = read_table(spark, f"{data_root}/sf0.001", "tweets")

    def start(inbox, root):
        stream = file_stream(spark, inbox, TWEETS_SCHEMA, max_files_per_trigger=1)
        run_to_end(jobs.start_tweet_daily_counts(stream, root, f"{root}/ckpt"))
        return spark.read.parquet(f"{root}/daily")

    daily = _in_two_runs(spark, tweets, "tweet_id", start, None)
    from textsignal.functions.dates import utc_date

    expected = jobs.daily_post_counts(tweets.withColumn("day", utc_date(F.col("created_at"))))
    cols = ["day", "posts", "reposts", "authors"]
    assert rows_of_spark(daily, cols) == rows_of_spark(expected, cols)


def test_topic_corpus_stream_folds_late_rows_into_days(spark, data_root):
    posts = read_table(spark, f"{data_root}/sf0.001", "forum_posts")

    def start(inbox, root):
        stream = file_stream(spark, inbox, FORUM_POSTS_SCHEMA, max_files_per_trigger=1)
        run_to_end(jobs.start_topic_corpus(stream, root, f"{root}/ckpt"))
        return spark.read.parquet(f"{root}/documents")

    # Hashing on the row number scatters titles and comments of a thread over the runs.
    docs = _in_two_runs(spark, posts, "_c0", start, None)
    cols = ["date_stock", "move", "label", "comment"]
    assert rows_of_spark(docs, cols) == rows_of_spark(th.topic_corpus(posts), cols)


def test_headline_scoring_stream_matches_batch(spark, data_root):
    headlines = read_table(spark, f"{data_root}/sf0.001", "headline_days")
    lexicon = lx.fit_lexicon(hl.train_tokens(hl.tokens(headlines))).select("word", "score")

    def start(inbox, root):
        stream = file_stream(spark, inbox, HEADLINE_DAYS_SCHEMA, max_files_per_trigger=1)
        run_to_end(jobs.start_headline_scoring(stream, lexicon, root, f"{root}/ckpt"))
        return spark.read.parquet(f"{root}/predictions")

    preds = _in_two_runs(spark, headlines, "date", start, None)
    tokens = hl.tokens(headlines)
    expected = lx.predict(lx.document_scores(lx.token_scores(hl.test_tokens(tokens), lexicon), hl.DOC_KEY))
    cols = ["edition", "day", "label", "prediction", "correct"]
    assert rows_of_spark(preds, cols) == rows_of_spark(expected, cols)
