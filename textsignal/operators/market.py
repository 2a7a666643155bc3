"""Daily price bars: upserts of re-fetched bars, close-to-close changes and a quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsignal.operators.threads import direction_label

BAR_KEY = ["symbol", "trade_date"]
BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "fetched_at"]


def latest_bars(quotes: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): the latest fetch, even if its prices are NULL.

    Ties on fetched_at go to the larger close (NULL lowest), then the larger volume.
    A max over a struct is associative and commutative, so applying fetches in any
    batches and any order, or twice, gives the same table; it is also partially
    aggregated before the shuffle.
    """
    best = quotes.groupBy(*BAR_KEY).agg(
        F.max(F.struct("fetched_at", "close", "volume", "open", "high", "low")).alias("b")
    )
    return best.select(
        *BAR_KEY,
        F.col("b.open").alias("open"),
        F.col("b.high").alias("high"),
        F.col("b.low").alias("low"),
        F.col("b.close").alias("close"),
        F.col("b.volume").alias("volume"),
        F.col("b.fetched_at").alias("fetched_at"),
    )


def merge_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` keyed (symbol, trade_date); a later fetch wins."""
    return latest_bars(existing.select(*BAR_COLUMNS).unionByName(updates.select(*BAR_COLUMNS)))


def price_changes(bars: DataFrame) -> DataFrame:
    """Percent close-to-close change from each symbol's previous bar with a close.

    The window is partitioned by symbol; a symbol holds one bar per trading day.
    """
    priced = bars.where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")
    by_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    prev_close = F.lag("close").over(by_symbol)
    change = F.try_divide(F.lit(100.0) * (F.col("close") - prev_close), prev_close)
    return priced.select(
        "symbol",
        "trade_date",
        "close",
        F.lag("trade_date").over(by_symbol).alias("prev_date"),
        change.alias("change_pct"),
    )


def index_moves(quotes: DataFrame) -> DataFrame:
    """Per index bar with a close: trade_date, close, prev_date, move in percent and its label.

    ``quotes`` holds bars of one index, as fetched. A bar whose latest fetch lacks a close is left
    out, and the next bar is compared with the one before it. The label is 1 above 0, else 0, and
    NULL without a move.
    """
    bars = latest_bars(quotes.withColumn("symbol", F.lit("index")))
    changes = price_changes(bars.where(~F.isnan("close")))
    move = F.col("change_pct").alias("move")
    return changes.select(
        "trade_date", "close", "prev_date", move, direction_label(F.col("change_pct")).alias("label")
    )


def validation_report(quotes: DataFrame) -> DataFrame:
    """Per symbol: rows, bars, restated days, NULL closes, first/last day and missing days.

    ``missing`` counts the trading days of other symbols between the symbol's first
    and last day that the symbol lacks. The distinct trading days (bounded by the
    calendar) are numbered once; a symbol's span then holds
    ``number(last) - number(first) + 1`` of them, found by two equi-joins.
    """
    rows = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    per_day = quotes.distinct().groupBy(*BAR_KEY).agg(F.count(F.lit(1)).alias("versions"))
    days = per_day.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("versions") > 1).alias("restated"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    nulls = (
        latest_bars(quotes)
        .groupBy("symbol")
        .agg(F.count_if(F.col("close").isNull()).alias("null_close"))
    )
    calendar = quotes.select("trade_date").distinct()
    numbered = calendar.select(
        "trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("n")
    )
    first = numbered.select(F.col("trade_date").alias("first_date"), F.col("n").alias("n_first"))
    last = numbered.select(F.col("trade_date").alias("last_date"), F.col("n").alias("n_last"))
    report = rows.join(days, "symbol").join(nulls, "symbol")
    report = report.join(F.broadcast(first), "first_date").join(F.broadcast(last), "last_date")
    missing = F.col("n_last") - F.col("n_first") + 1 - F.col("bars")
    return report.select(
        "symbol",
        "rows",
        "bars",
        "restated",
        "null_close",
        "first_date",
        "last_date",
        missing.cast("bigint").alias("missing"),
    )
