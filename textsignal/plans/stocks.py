"""Predictions per stock, and of new documents by a model learned before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions.dates import utc_date
from textsignal.functions.hashing import split_side
from textsignal.functions.text import strip_punctuation
from textsignal.operators import features as ft
from textsignal.operators import market as mk
from textsignal.operators import models as md
from textsignal.operators import threads as th
from textsignal.operators.term_bayes import fit_term_bayes
from textsignal.plans.ml import featurized_documents
from textsignal.session import run_dir
from textsignal.sources.tables import read_table

STOCK_KEY = ["symbol", "date_stock"]


def stock_comments(posts: DataFrame, keywords: DataFrame, changes: DataFrame) -> DataFrame:
    """Comments on each stock: symbol, date_stock, move, row number and prepared comment.

    A stock is a topic of ``keywords`` that ``changes`` has prices of. A thread may be about
    several, and its comments then count for each. Days without a price change are left out.
    """
    moves = changes.where(F.col("change_pct").isNotNull()).select(
        "symbol", F.col("trade_date").alias("date_stock"), F.col("change_pct").alias("move")
    )
    rows = posts.where(F.col("comment").isNotNull() & F.col("timestamp").isNotNull()).select(
        "_c0",
        "id",
        utc_date(F.col("timestamp")).alias("date_stock"),
        strip_punctuation(F.lower("comment")).alias("comment"),
    )
    threads = th.topic_thread_ids(posts, keywords).withColumnRenamed("topic", "symbol")
    about = threads.join(changes.select("symbol").distinct(), "symbol", "left_semi")
    # Rows of other threads go before the shuffle that removes copies.
    kept = th.distinct_posts(th.thread_rows(rows, about.select("id").distinct()))
    return kept.join(about, "id").join(moves, STOCK_KEY)


def run_stock_directions(comments: DataFrame, out: str) -> DataFrame:
    """Learn one naive Bayes classifier per stock and predict the stock's held-out days.

    Tables written below ``out``: documents (one row per stock and day, with label and side),
    terms (their term counts), predictions, and accuracy per stock.
    """
    spark = comments.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    docs = comments.groupBy(*STOCK_KEY, "move").agg(F.count(F.lit(1)).alias("comments"))
    label = th.direction_label(F.col("move"))
    docs = saved(docs.withColumns({"label": label, "side": split_side(F.col("date_stock"))}), "documents")
    counts = saved(ft.document_terms(comments, STOCK_KEY), "terms")
    model = fit_term_bayes(docs.where("side = 'train'"), counts, STOCK_KEY, ["symbol"])
    predictions = saved(
        model.predict(docs.where("side = 'test'"), counts, STOCK_KEY).select(
            *STOCK_KEY, "comments", "move", "label", "prediction", "probability"
        ),
        "predictions",
    )
    right = F.col("prediction") == F.col("label")
    accuracy = predictions.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg(right.cast("double")).alias("accuracy")
    )
    saved(accuracy, "accuracy")
    return predictions


def stock_direction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole stock job: forum threads about each stock, joined with its prices, predict its days."""
    changes = mk.price_changes(mk.latest_bars(read_table(spark, folder, "price_quotes")))
    comments = stock_comments(
        read_table(spark, folder, "forum_posts"), read_table(spark, folder, "topic_keywords"), changes
    )
    return run_stock_directions(comments, run_dir(spark, "stock_direction"))


def score_new_documents(rows: DataFrame, key: list[str], saved: str) -> DataFrame:
    """Score new documents by the feature chain and classifier saved below ``saved``.

    ``rows`` has the ``comment`` texts, one or more per document. Nothing is fitted: words that
    the chain does not know add nothing, and a document without known words gets the class priors.
    """
    chain = PipelineModel.load(f"{saved}/feature_chain")
    model = NaiveBayesModel.load(f"{saved}/naive_bayes")
    vectors = ft.new_document_vectors(rows, chain, key)
    return md.score(model, vectors, [*key, "tokens"])


def saved_model_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from forum documents, save the model, and score each day's short posts with it."""
    saved = run_dir(spark, "saved_model")
    chain, featurized = featurized_documents(spark, folder)
    chain.write().save(f"{saved}/feature_chain")
    md.naive_bayes().fit(featurized.where("side = 'train'")).write().save(f"{saved}/naive_bayes")

    tweets = read_table(spark, folder, "tweets").select(
        "tweet_id",
        utc_date(F.col("created_at")).alias("day"),
        strip_punctuation(F.lower("text")).alias("comment"),
    )
    posts = tweets.distinct()
    per_day = posts.groupBy("day").agg(F.count(F.lit(1)).alias("posts"))
    return score_new_documents(posts, ["day"], saved).join(per_day, "day").select(
        "day", "posts", "tokens", "prediction", "probability"
    )
