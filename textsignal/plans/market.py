"""Price queries over ``price_quotes``: daily bars as fetched, with re-fetches and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions.dates import utc_date
from textsignal.functions.numeric import usable_double
from textsignal.operators import market as mk
from textsignal.operators.threads import direction_label
from textsignal.plans.forum import posts_by_day
from textsignal.session import run_dir
from textsignal.sources.tables import PRICE_QUOTES_SCHEMA, read_table

# Symbol whose moves ``posts_with_moves`` attaches when none is given.
DEFAULT_SYMBOL = "XCJ"


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_quotes")


def upsert_price_table(spark: SparkSession, updates: DataFrame, table_path: str | None, out_path: str) -> DataFrame:
    """Merge fetched bars into the price table at ``table_path`` (if any) and write the result.

    The merged table goes to ``out_path`` (a new folder, so a failed run leaves the
    old table intact) and is returned read back.
    """
    if table_path:
        existing = spark.read.parquet(table_path)
    else:
        existing = spark.createDataFrame([], PRICE_QUOTES_SCHEMA)
    mk.merge_bars(existing, updates).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def price_quote_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched bars as a price table: the older half first, then the newer half merged into it.

    Bars without a fetch time count as older.
    """
    out = run_dir(spark, "price_quote_upsert")
    quotes = _quotes(spark, folder)
    fetched = F.unix_micros("fetched_at")
    middle = quotes.agg(((F.min(fetched) + F.max(fetched)) / 2).alias("middle")).first().middle
    newer = F.coalesce(fetched > middle, F.lit(False))
    upsert_price_table(spark, quotes.where(~newer), None, f"{out}/older")
    return upsert_price_table(spark, quotes.where(newer), f"{out}/older", f"{out}/prices")


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's percent change from its previous bar with a close."""
    return mk.price_changes(mk.latest_bars(_quotes(spark, folder)))


def index_move_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each trading day's up or down label from the closing levels of ``index_quotes``."""
    return mk.index_moves(read_table(spark, folder, "index_quotes"))


def attached_move_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the index moves attached to forum rows against the stored closes, per UTC day.

    All training labels come from the attached moves. ``conflicts`` counts the rows whose direction
    differs from that of the stored move. Rows are added up per day before the stored moves join them.
    """
    posts = read_table(spark, folder, "forum_posts").where(F.col("timestamp").isNotNull())
    rows = posts.select("_c0", utc_date(F.col("timestamp")).alias("day"), "sp500").dropDuplicates(["_c0"])
    usable = F.when(usable_double(F.col("sp500")), F.col("sp500"))
    label = direction_label(F.col("sp500"))
    days = rows.groupBy("day").agg(
        F.count("*").alias("posts"),
        (F.count("*") - F.count(usable)).alias("missing"),
        F.min(usable).alias("low"),
        F.max(usable).alias("high"),
        F.count_if(label == 1).alias("_up"),
        F.count_if(label == 0).alias("_down"),
    )
    stored = index_move_labels(spark, folder).select(F.col("trade_date").alias("day"), "move", "label")
    conflicts = F.when(F.col("label") == 1, F.col("_down")).when(F.col("label") == 0, F.col("_up")).otherwise(0)
    return days.join(stored, "day", "left").select(
        "day", "posts", "missing", "low", "high", F.col("move").alias("stored_move"), conflicts.alias("conflicts")
    )


def posts_with_moves(spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Every dated forum row with the symbol's change on its UTC day (NULL when no bar)."""
    changes = mk.price_changes(mk.latest_bars(_quotes(spark, folder).where(F.col("symbol") == symbol)))
    day_change = changes.select(F.col("trade_date").alias("date_stock"), "change_pct")
    posts = posts_by_day(read_table(spark, folder, "forum_posts"))
    return posts.join(day_change, "date_stock", "left").select("_c0", "id", "date_stock", "change_pct")


def price_quote_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol quality report of the fetched bars, written below the work folder."""
    out = f"{run_dir(spark, 'price_quote_validation')}/report"
    mk.validation_report(_quotes(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
