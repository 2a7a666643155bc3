"""Shared pieces of the stream jobs: sources, stores and partition rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


#: Rows of a micro-batch per task that writes them, at most about this many.
ROWS_PER_SHARE = 1_000_000


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder, in whatever file system it names; an error if it is missing."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.getFileStatus(target).isDirectory()


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table_file: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest file first.

    ``table_file`` names one table inside a folder of tables, which is either a single file or a
    folder of part files; ``max_files_per_trigger`` caps each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if table_file and is_folder(spark, f"{path}/{table_file}"):
        path = f"{path}/{table_file}"
    elif table_file:
        # A stream cannot start from a single file, only from a folder with a filter on names.
        reader = reader.option("pathGlobFilter", table_file)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def month_of(day) -> F.Column:
    """First day of the month: the partition key of stores and per-day result tables."""
    return F.trunc(day, "month")


def store_batch(batch: DataFrame, store: str, epoch_id: int, partition_by: str | None = None) -> None:
    """Write a micro-batch below ``store/epoch=<id>``; a replay of the same batch overwrites it."""
    if partition_by:
        # A small batch gets one file per partition value; a large one is shared by more tasks.
        shares = batch.count() // ROWS_PER_SHARE + 1
        share = F.pmod(F.xxhash64(*batch.columns), F.lit(shares))
        batch.repartition(partition_by, share).write.mode("overwrite").partitionBy(partition_by).parquet(
            f"{store}/epoch={epoch_id}"
        )
    else:
        batch.write.mode("overwrite").parquet(f"{store}/epoch={epoch_id}")


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a store (or one batch of it) with its known schema, so an empty one reads as empty.

    The batch a row came in is left out, so that a row repeated in a later batch equals the first.
    """
    return spark.read.schema(schema).parquet(path).drop("epoch")


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a job's result table; a stream that never produced a row gives an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def rewrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (
        df.repartition(partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def distinct_values(df: DataFrame, column: str) -> list:
    """The distinct values of a low-cardinality column (e.g. the days one batch touches)."""
    return [r[0] for r in df.select(column).distinct().collect()]
