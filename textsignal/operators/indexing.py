"""Running totals and dense numbers over a whole table, without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsignal.session import written


def running_total(df: DataFrame, order_col: str, value_col: str, total_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over all rows with a smaller ``order_col``.

    Rows are dealt out by ranges of ``order_col``, which hold about equally many rows, and written, so
    that the ranges stay as they are. Each range is added up by its own task; only the sums of the
    ranges, one row per partition, are ordered in one place. ``order_col`` must be unique.
    """
    ranged = written(df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum(value_col).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_offset") + F.coalesce(F.sum(value_col).over(inside), F.lit(0))
    return ranged.join(offsets, "_range").withColumn(total_col, total).drop("_range", "_offset")


def dense_index(df: DataFrame, order_col: str, index_col: str = "idx") -> DataFrame:
    """Number the distinct, non-NULL values of ``order_col`` from 1 in ascending (byte) order."""
    counted = running_total(df.withColumn("_one", F.lit(1)), order_col, "_one", "_before")
    return counted.withColumn(index_col, (F.col("_before") + 1).cast("bigint")).drop("_one", "_before")
