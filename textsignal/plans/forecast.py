"""Daily forecasts of the index from forum and short posts written before it moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.functions.dates import utc_date
from textsignal.functions.text import strip_punctuation
from textsignal.operators import features as ft
from textsignal.operators import forecast as fc
from textsignal.operators import market as mk
from textsignal.operators import metrics
from textsignal.operators import threads as th
from textsignal.session import run_dir, written
from textsignal.sources.tables import read_table

DAY = "trade_date"


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    """UTC day and prepared text of every post of an index thread and of every short post."""
    posts = read_table(spark, folder, "forum_posts")
    rows = th.thread_rows(posts, th.matching_thread_ids(posts)).where("comment is not null and timestamp is not null")
    forum = rows.select("_c0", utc_date(F.col("timestamp")).alias("day"), F.col("comment").alias("text"))
    tweets = read_table(spark, folder, "tweets").select(
        "tweet_id", utc_date(F.col("created_at")).alias("day"), "text"
    )
    both = forum.dropDuplicates(["_c0"]).drop("_c0").unionByName(tweets.dropDuplicates(["tweet_id"]).drop("tweet_id"))
    return both.select("day", strip_punctuation(F.lower("text")).alias("comment"))


def _daily_texts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """One document per trading day with posts, and the term counts of each.

    A document has the posts from its trading day until the day before the next one, whose move is its
    target. The last one has all later posts.
    """
    moves = mk.index_moves(read_table(spark, folder, "index_quotes"))
    order = Window.orderBy(DAY)
    days = written(
        moves.select(DAY, *[F.lead(c).over(order).alias(n) for c, n in ((DAY, "target_date"), ("move", "move"), ("label", "label"))]),
        "trading_days",
    )
    until = F.coalesce(F.date_sub("target_date", 1), F.col(DAY))
    calendar = days.select(DAY, F.explode(F.sequence(DAY, until)).alias("day"))
    last = days.select(F.max(DAY)).scalar()
    posts = _posts(spark, folder).withColumn("day", F.least("day", last))
    dated = written(posts.join(calendar, "day").select(DAY, "comment"), "dated_posts")
    docs = days.join(dated.groupBy(DAY).agg(F.count("*").alias("posts")), DAY)
    return docs, written(ft.document_terms(dated, [DAY]), "daily_terms")


def _forecast(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The forecasts, and what each term contributed to them."""
    docs, counts = _daily_texts(spark, folder)
    past = fc.past_terms(docs, counts, DAY)
    totals = fc.past_totals(docs, past, DAY)
    parts = fc.contributions(totals, past, DAY)
    return fc.forecasts(totals, parts, DAY), parts


def index_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the index's next move from the posts before it, learning from the past only.

    Writes the forecasts, and their accuracy and ROC area where the move is known.
    """
    out = run_dir(spark, "index_forecast")
    found, _ = _forecast(spark, folder)
    found.select(DAY, "target_date", "posts", "move", "label", "prediction", "probability").write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    metrics.auc_scores(forecasts.where(F.col("label").isNotNull())).write.parquet(f"{out}/report")
    return forecasts


def forecast_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that weighed most in each forecast, for up (positive) or down."""
    parts = _forecast(spark, folder)[1].withColumn("contribution", F.round("contribution", 9))
    order = Window.partitionBy(DAY).orderBy(F.desc(F.abs("contribution")), "term")
    ranked = parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(DAY, "rank", "term", "n", "contribution")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What following the forecasts would have earned, beside simply holding the index."""
    return fc.backtest(index_forecast_job(spark, folder), "target_date")
