"""The stream jobs: forum ingest, daily post counts, daily topic documents, headline scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from textsignal.functions.dates import utc_date
from textsignal.operators import headlines as hl
from textsignal.operators import lexicon as lx
from textsignal.operators import threads as th
from textsignal.sources.tables import (
    FORUM_POSTS_SCHEMA,
    HEADLINE_DAYS_SCHEMA,
    TWEETS_SCHEMA,
    read_table,
)
from textsignal.session import run_dir
from textsignal.streaming.common import (
    distinct_values,
    file_stream,
    month_of,
    read_result,
    read_store,
    rewrite_partitions,
    run_to_end,
    store_batch,
)


DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("posts", T.LongType()),
        T.StructField("reposts", T.LongType()),
        T.StructField("authors", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)
DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("date_stock", T.DateType()),
        T.StructField("move", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("comment", T.StringType()),
        T.StructField("month", T.DateType()),
    ]
)
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("edition", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("correct", T.BooleanType()),
        T.StructField("month", T.DateType()),
    ]
)


# ---------------------------------------------------------------- forum ingest


def start_forum_ingest(posts: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new ``_c0`` once to the Parquet table at ``table``.

    The de-duplication keeps every seen ``_c0`` in state (no watermark: rows may
    arrive arbitrarily late); the file sink commits each batch exactly once
    through its log, so restarts neither lose nor double rows.
    """
    deduped = posts.dropDuplicates(["_c0"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def forum_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``forum_posts`` as a stream into a de-duplicated table; return the table."""
    out = run_dir(spark, "forum_stream_ingest")
    stream = file_stream(spark, folder, FORUM_POSTS_SCHEMA, table_file="forum_posts.parquet")
    run_to_end(start_forum_ingest(stream, f"{out}/table", f"{out}/checkpoint"))
    return read_result(spark, f"{out}/table", FORUM_POSTS_SCHEMA)


# ---------------------------------------------------------------- daily post counts


def daily_post_counts(posts: DataFrame) -> DataFrame:
    """Per UTC day: distinct posts, distinct reposts and distinct authors."""
    return posts.groupBy("day").agg(
        F.count_distinct("tweet_id").alias("posts"),
        F.count_distinct(F.when(F.col("retweet_of").isNotNull(), F.col("tweet_id"))).alias("reposts"),
        F.count_distinct("user_handle").alias("authors"),
    )


def start_tweet_daily_counts(tweets: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep ``out/daily`` equal to the daily counts over every post seen so far.

    Posts are stored and counts rewritten by month: a batch recomputes the days of
    every month it touches from all stored posts of those months.
    """
    store = f"{out}/posts"
    day = utc_date(F.col("created_at"))
    rows = tweets.select(
        "tweet_id", day.alias("day"), month_of(day).alias("month"), "user_handle", "retweet_of"
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            months = distinct_values(batch, "month")
            if not months:
                return
            store_batch(batch, store, epoch_id, partition_by="month")
            stored = read_store(batch.sparkSession, store, batch.schema)
            stored = stored.where(F.col("month").isin(months))
            counts = daily_post_counts(stored).withColumn("month", month_of(F.col("day")))
            rewrite_partitions(counts, f"{out}/daily", "month")
        finally:
            batch.unpersist()

    return (
        rows.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def tweet_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily post, repost and author counts from ``tweets`` read as a stream."""
    out = run_dir(spark, "tweet_stream_daily_counts")
    stream = file_stream(spark, folder, TWEETS_SCHEMA, table_file="tweets.parquet")
    run_to_end(start_tweet_daily_counts(stream, out, f"{out}/checkpoint"))
    return read_result(spark, f"{out}/daily", DAILY_COUNTS_SCHEMA).select(
        "day", "posts", "reposts", "authors"
    )


# ---------------------------------------------------------------- daily topic documents


def start_topic_corpus(posts: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep ``out/documents`` equal to the labelled daily documents of all rows seen so far.

    Each batch stores its usable rows (by month) and its matching thread ids. The
    months to rebuild are the batch's own months plus every stored month of a
    thread that starts matching in this batch (its title row may come after its
    comments); their documents are recomputed from all stored rows.
    """
    rows_store, ids_store = f"{out}/rows", f"{out}/ids"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            usable = th.shape_topic_rows(th.usable_rows(batch))
            usable = usable.withColumn("month", month_of(F.col("date_stock")))
            new_ids = th.matching_thread_ids(batch)
            store_batch(usable, rows_store, epoch_id, partition_by="month")
            store_batch(new_ids, ids_store, epoch_id)
            stored = read_store(spark, rows_store, usable.schema)
            months = set(distinct_values(usable, "month"))
            known = spark.read.schema("id string, epoch long").parquet(ids_store)
            earlier = known.where(F.col("epoch") < epoch_id)
            first_match = new_ids.join(earlier, "id", "left_anti")
            months |= set(distinct_values(stored.join(first_match, "id", "left_semi"), "month"))
            if not months:
                return
            ids = known.select("id").distinct()
            touched = stored.where(F.col("month").isin(list(months)))
            docs = th.label_documents(th.daily_documents(th.thread_rows(touched, ids)))
            docs = docs.withColumn("month", month_of(F.col("date_stock")))
            rewrite_partitions(docs, f"{out}/documents", "month")
        finally:
            batch.unpersist()

    return (
        posts.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def forum_stream_topic_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Daily topic documents maintained from ``forum_posts`` read as a stream."""
    out = run_dir(spark, "forum_stream_topic_corpus")
    stream = file_stream(spark, folder, FORUM_POSTS_SCHEMA, table_file="forum_posts.parquet")
    run_to_end(start_topic_corpus(stream, out, f"{out}/checkpoint"))
    return read_result(spark, f"{out}/documents", DOCUMENTS_SCHEMA).select(
        "date_stock", "move", "label", "comment"
    )


# ---------------------------------------------------------------- headline scoring


def start_headline_scoring(headlines: DataFrame, lexicon: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep ``out/predictions`` equal to the word-score predictions of all test rows seen so far.

    Rows with a bad date or label and training days are not stored. A second row
    for a document joins it (smallest label), so the documents a batch touches are
    rescored from every stored row of theirs. Rows and predictions are kept by
    month; a batch rescores every month it touches.
    """
    store = f"{out}/rows"
    rows = hl.with_day(headlines).where(
        F.col("day").isNotNull()
        & F.col("label").isin(0, 1)
        & (F.col("day") >= F.lit(hl.SPLIT_DAY).cast("date"))
    )
    rows = rows.withColumn("month", month_of(F.col("day")))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            months = distinct_values(batch, "month")
            if not months:
                return
            store_batch(batch, store, epoch_id, partition_by="month")
            stored = read_store(spark, store, batch.schema).where(F.col("month").isin(months))
            tokens = hl.test_tokens(hl.tokens(stored.drop("day", "month")))
            scored = lx.predict(lx.document_scores(lx.token_scores(tokens, lexicon), hl.DOC_KEY))
            preds = scored.select(*hl.DOC_KEY, "label", "prediction", "correct")
            preds = preds.withColumn("month", month_of(F.col("day")))
            rewrite_partitions(preds, f"{out}/predictions", "month")
        finally:
            batch.unpersist()

    return (
        rows.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def headline_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Word-score predictions for test headline days arriving as a stream."""
    out = run_dir(spark, "headline_stream_scoring")
    headlines = read_table(spark, folder, "headline_days")
    lexicon = lx.fit_lexicon(hl.train_tokens(hl.tokens(headlines))).select("word", "score")
    lexicon.write.parquet(f"{out}/lexicon")
    lexicon = spark.read.parquet(f"{out}/lexicon")
    stream = file_stream(spark, folder, HEADLINE_DAYS_SCHEMA, table_file="headline_days.parquet")
    run_to_end(start_headline_scoring(stream, lexicon, out, f"{out}/checkpoint"))
    return read_result(spark, f"{out}/predictions", PREDICTIONS_SCHEMA).select(
        "edition", "day", "label", "prediction", "correct"
    )
