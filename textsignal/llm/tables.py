"""Intermediate tables in the shared work folder, and rows that keep all their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the steps before it, so a lost executor costs a read of the
    shared folder instead of a rerun, and steps that use it twice compute it once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *columns: Column) -> DataFrame:
    """The rows of ``df`` in one column ``row``, beside new columns that can't clash with theirs."""
    return df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row"), *columns)


def unpacked(df: DataFrame, name: str, result: Column) -> DataFrame:
    """The rows that ``packed`` took, with ``result`` as ``name`` in place of a column so called."""
    fields = [f for f in df.schema["row"].dataType.names if f.lower() != name.lower()]
    # In two steps, because ``result`` could otherwise mean a column of the row.
    done = df.select("row", result.alias("result"))
    return done.select(*[F.col("row")[f].alias(f) for f in fields], F.col("result").alias(name))
