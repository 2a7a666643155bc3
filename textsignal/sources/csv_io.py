"""CSV readers with explicit schemas for the headline and forum exports.

Both keep NULL and the empty string apart: an empty unquoted field is NULL and a
quoted empty field ("") is the empty string. Spark's reader only does so when its
``nullValue`` is a string that never occurs in the data, so a control character is
used as the NULL marker (the parser then maps unquoted empty fields to it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsignal.sources.tables import FORUM_POSTS_SCHEMA, HEADLINE_DAYS_SCHEMA

NULL_MARKER = "\u0000"
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Forum exports separate fields with the yen sign (U+00A5).
FORUM_SEPARATOR = "¥"

# Column for the raw text of records with a field that can't be read as its type; else NULL.
RECORD = "_record"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    multiline: bool = False,
    timestamp_format: str = ISO_MICROS_UTC,
    records: bool = False,
) -> DataFrame:
    """Read CSV files with a header, an explicit schema and doubled-quote escaping.

    A field that can't be read as its type is NULL. With ``records`` the column ``_record`` then holds
    the raw record, and ``malformed_fields`` tells which fields these are.
    """
    raw = [T.StructField(RECORD, T.StringType())] if records else []
    return (
        spark.read.schema(T.StructType([*schema.fields, *raw]))
        .options(**_format(sep), header=True, multiLine=multiline, timestampFormat=timestamp_format)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RECORD)
        .csv(path)
    )


def _format(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "nanValue": "NaN",
    }


def malformed_fields(rows: DataFrame, keep: list[str], sep: str = ",") -> DataFrame:
    """One row per field that could not be read: the ``keep`` columns, ``field``, ``value``, ``record``.

    ``rows`` comes from ``read_csv`` with ``records``. ``value`` is the field's text as it stands in the file. Empty fields are
    never malformed, and repeated records count once.
    """
    names = [name for name in rows.columns if name != RECORD]
    all_text = ", ".join(f"`{name}` string" for name in names)
    read = rows.where(F.col(RECORD).isNotNull()).withColumn("_texts", F.from_csv(RECORD, all_text, _format(sep)))

    def unread(name: str) -> Column:
        value = F.col("_texts")[name]
        return F.when(F.col(name).isNull() & (value != ""), F.struct(F.lit(name).alias("field"), value.alias("value")))

    found = [unread(name) for name in names]
    each = read.select(*keep, F.explode(F.array_compact(F.array(*found))).alias("_bad"), F.col(RECORD).alias("record"))
    return each.select(*keep, "_bad.field", "_bad.value", "record").distinct()


def read_headline_csv(spark: SparkSession, path: str, records: bool = False) -> DataFrame:
    """Daily headline CSV: comma-separated, quoted when needed (edition, date, label, top1..top25).

    A quoted headline may hold line breaks, so a file is read by one task and then spread out.
    """
    return _spread(read_csv(spark, path, HEADLINE_DAYS_SCHEMA, multiline=True, records=records))


def _spread(rows: DataFrame) -> DataFrame:
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def read_forum_csv(spark: SparkSession, path: str, records: bool = False) -> DataFrame:
    """Forum export CSV: yen-sign-separated, quoted multi-line text, ISO-8601 UTC timestamps.

    A multi-line file cannot be split, so each file is read by one task; the
    result is repartitioned before further work spreads it over the cluster.
    """
    return _spread(
        read_csv(spark, path, FORUM_POSTS_SCHEMA, sep=FORUM_SEPARATOR, multiline=True, records=records)
    )
