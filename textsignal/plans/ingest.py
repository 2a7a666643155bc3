"""Ingest jobs: CSV exports read with explicit schemas, validated and written as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions.text import HEADLINE_SLOTS
from textsignal.operators.headlines import with_day
from textsignal.session import written
from textsignal.sources.csv_io import (
    FORUM_SEPARATOR,
    RECORD,
    malformed_fields,
    read_forum_csv,
    read_headline_csv,
)

CLEAN_HEADLINE_COLUMNS = ["edition", "day", "label", *HEADLINE_SLOTS]


def split_headlines(headlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) distinct headline rows.

    Clean rows have a real YYYY-MM-DD date after trimming and a 0/1 label; they
    keep every value as given and gain ``day``. Rejected rows keep their raw
    columns and a ``reason``: bad_date (checked first) or bad_label.
    """
    rows = with_day(headlines.dropDuplicates())
    good_label = F.col("label").isin(0, 1) & F.col("label").isNotNull()
    clean = rows.where(F.col("day").isNotNull() & good_label).select(*CLEAN_HEADLINE_COLUMNS)
    reason = F.when(F.col("day").isNull(), "bad_date").otherwise("bad_label")
    rejected = rows.where(F.col("day").isNull() | ~F.coalesce(good_label, F.lit(False)))
    rejected = rejected.withColumn("reason", reason).drop("day")
    return clean, rejected


def ingest_headline_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read headline CSV, and write three tables below ``out_dir``; returns the first.

    ``clean`` has the clean rows and ``quarantine`` the rejected ones. ``malformed`` has every field
    that is not of its column's type, with the raw record.
    """
    rows = written(read_headline_csv(spark, csv_path, records=True), "headline_csv")
    malformed_fields(rows, ["edition", "date"]).write.parquet(f"{out_dir}/malformed")
    clean, rejected = split_headlines(rows.drop(RECORD))
    clean.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")


def ingest_forum_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read the forum export CSV and write its sound records, row for row, as a table; returns it.

    The files are parsed once, into ``out_dir/posts``, with sound and malformed records in folders of their
    own. ``out_dir/quarantine`` has every malformed field with its raw record.
    """
    rows = read_forum_csv(spark, csv_path, records=True).withColumn("sound", F.col(RECORD).isNull())
    rows.write.mode("errorifexists").partitionBy("sound").parquet(f"{out_dir}/posts")
    records = spark.read.schema(rows.schema).parquet(f"{out_dir}/posts")
    malformed = malformed_fields(records.where(~F.col("sound")).drop("sound"), ["_c0"], FORUM_SEPARATOR)
    malformed.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return records.where("sound").drop("sound", RECORD)
