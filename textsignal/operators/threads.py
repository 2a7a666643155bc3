"""Forum threads: keyword matching, thread selection and daily topic documents.

A thread is all rows sharing an ``id``. A thread is about a topic when any of its
rows has a title containing one of the topic's keywords. Threads are selected by
an exact left-semi join on ``id``; adaptive execution broadcasts the matching ids
when they measure small at run time and otherwise splits the partitions of hot
threads (one daily discussion thread can hold a large share of all rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.functions.dates import strip_space, utc_date
from textsignal.functions.numeric import usable_double
from textsignal.functions.text import INDEX_KEYWORDS, mentions_any, strip_punctuation

DAY_KEY = ["date_stock", "move"]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per export row number ``_c0``, which must be among the columns.

    Re-exported copies of a row are identical, so whole rows are compared. Filter rows and select
    columns first: what is left out here is not shuffled.
    """
    return posts.distinct()


def keyword_flags(posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS) -> DataFrame:
    """Rows with a title, flagged when the title contains a keyword, ignoring case."""
    titled = posts.where(F.col("title").isNotNull())
    return distinct_posts(
        titled.select("_c0", "id", mentions_any(F.col("title"), keywords).alias("matches"))
    )


def matching_thread_ids(posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS) -> DataFrame:
    """Distinct ids of threads having a row whose title contains a keyword."""
    hits = posts.where(F.col("title").isNotNull() & mentions_any(F.col("title"), keywords))
    return hits.select("id").distinct()


def thread_rows(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """Every row whose thread id is among ``ids`` (exact semi join)."""
    return posts.join(ids, "id", "left_semi")


def direction_label(move) -> F.Column:
    """1 for a move above 0, 0 for a move at or below 0, NULL for a missing or NaN move."""
    return F.when(usable_double(move), F.when(move > 0, 1).otherwise(0)).cast("int")


def clean_posts(posts: DataFrame, move: str = "sp500") -> DataFrame:
    """Rows with a comment, a usable move and a time: id, UTC trading day, move, lowercased comment."""
    return distinct_posts(
        usable_rows(posts, move).select(
            "_c0",
            "id",
            utc_date(F.col("timestamp")).alias("date_stock"),
            F.col(move),
            F.lower(F.col("comment")).alias("comment"),
        )
    )


def usable_rows(posts: DataFrame, move: str = "sp500") -> DataFrame:
    """Rows with a comment, a move that is neither NULL nor NaN, and a timestamp."""
    return posts.where(
        F.col("comment").isNotNull()
        & usable_double(F.col(move))
        & F.col("timestamp").isNotNull()
    )


def shape_topic_rows(rows: DataFrame, move: str = "sp500", strip: bool = True) -> DataFrame:
    """date_stock, move, ts, _c0, id and comment (lowercased, punctuation stripped when ``strip``)."""
    comment = F.lower(F.col("comment"))
    if strip:
        comment = strip_punctuation(comment)
    return rows.select(
        utc_date(F.col("timestamp")).alias("date_stock"),
        F.col(move).alias("move"),
        F.col("timestamp").alias("ts"),
        "_c0",
        "id",
        comment.alias("comment"),
    )


def topic_rows(
    posts: DataFrame,
    keywords: Sequence[str] = INDEX_KEYWORDS,
    move: str = "sp500",
    strip: bool = True,
) -> DataFrame:
    """Usable rows of matching threads, one per comment, ready to be joined into days.

    Matching ids are found on all rows before any row is dropped, so a thread whose
    only titled row has no comment still counts. Columns: date_stock, move, ts (the
    timestamp), _c0, id and comment (lowercased, punctuation stripped when ``strip``).
    Copies of a row are not removed here; ``daily_documents`` collapses them.
    """
    ids = matching_thread_ids(posts, keywords)
    selected = thread_rows(usable_rows(posts, move), ids)
    return shape_topic_rows(selected, move, strip)


def unique_topic_rows(
    posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS, move: str = "sp500"
) -> DataFrame:
    """Topic rows, one per ``_c0``.

    For counts per document without building the document string: comments are
    joined with spaces, so counting tokens per row and summing per document gives
    the document's counts. Rows are spread by their whole content, so a busy day is
    shared by many tasks.
    """
    return distinct_posts(topic_rows(posts, keywords, move))


def label_documents(docs: DataFrame) -> DataFrame:
    """date_stock, move, label (1 if move > 0) and comment of daily documents."""
    return docs.select(*DAY_KEY, direction_label(F.col("move")).alias("label"), "comment")


def daily_documents(rows: DataFrame, sep: str = " ") -> DataFrame:
    """One document per (date_stock, move): comments joined by ``sep`` in (ts, _c0) order.

    Identical copies of a row collapse inside the set aggregate, so no separate
    de-duplication shuffle is needed. ``comments`` is the number of rows joined.
    """
    grouped = rows.groupBy(*DAY_KEY).agg(
        F.sort_array(F.collect_set(F.struct("ts", "_c0", "comment"))).alias("_rows")
    )
    return grouped.select(
        *DAY_KEY,
        F.size("_rows").cast("bigint").alias("comments"),
        F.array_join(F.transform("_rows", lambda r: r["comment"]), sep).alias("comment"),
    )


def topic_corpus(
    posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS, move: str = "sp500"
) -> DataFrame:
    """Labelled daily documents: date_stock, move, label (1 if move > 0), comment."""
    return label_documents(daily_documents(topic_rows(posts, keywords, move)))


def clean_keywords(keywords: DataFrame) -> DataFrame:
    """Keyword table rows with surrounding white space removed, repeats once, lowercased key."""
    trimmed = keywords.select(
        strip_space(F.col("topic")).alias("topic"), strip_space(F.col("keyword")).alias("keyword")
    )
    return trimmed.distinct().withColumn("keyword_lc", F.lower("keyword"))


def topic_thread_ids(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct (topic, id) where some row of thread ``id`` has a title holding a topic keyword.

    Comments often repeat their thread's title, so titles are made distinct before each is
    compared with the keyword table.
    """
    kw = clean_keywords(keywords).select("topic", "keyword_lc")
    titled = posts.where(F.col("title").isNotNull()).select("id", F.lower("title").alias("_t")).distinct()
    hits = titled.join(kw, F.col("_t").contains(F.col("keyword_lc")))
    return hits.select("topic", "id").distinct()


def topic_threads(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Matching (topic, id) with the number of distinct rows of that thread."""
    sizes = distinct_posts(posts.select("_c0", "id")).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return topic_thread_ids(posts, keywords).join(sizes, "id").select("topic", "id", "rows")


def topic_daily_mentions(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per topic and UTC day: rows and distinct threads of matching threads."""
    dated = posts.where(F.col("timestamp").isNotNull())
    rows = distinct_posts(dated.select("_c0", "id", utc_date(F.col("timestamp")).alias("day")))
    # Counted per thread and day first, so that a thread with many rows meets its topics as one.
    per_thread = rows.groupBy("id", "day").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_thread.join(topic_thread_ids(posts, keywords), "id")
    return joined.groupBy("topic", "day").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("threads")
    )
