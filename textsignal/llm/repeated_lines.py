"""Drop lines that many documents repeat, so that each stays in one document only.

Documents are taken in batches, from the largest key down. The hashes of the repeated lines that
earlier batches had are kept as runs, sorted by hash. A batch is anti-joined with the runs: what is
left are lines met for the first time. They belong to the batch's document with the largest key, and
become a run of their own. Runs lie in levels. A level that is full is merged into one run of the
next, so the number of runs grows with the logarithm of the number of batches.

Only hashes and keys are shuffled by line, one row per line and batch, so a line that is in every
document makes no hot group. Lines are compared by 64-bit hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.llm.tables import packed, stored, unpacked
from textsignal.session import run_dir

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
BATCHES = 8
#: ASCII white space: what is stripped from a line before it is compared.
WHITE_SPACE = " \t\n\v\f\r"
#: Letters that ``lower`` would change too, and code points too new for the pattern to know.
_OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}\p{Cn}&&[^\x00-\x7F]]"
_BEFORE_ALL = -(1 << 63)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    exact = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(_OTHER_CAPITALS), exact).otherwise(F.lower(text))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The hash of each line, stripped and in lower case; null for lines under ``min_length``."""

    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(F.length(key) >= min_length, F.xxhash64(ascii_lower(key)))

    return F.transform(_lines(text), hashed)


@dataclass
class LineRuns:
    """Lines met so far and the key of the document that keeps each: (line, id), sorted by line.

    ``levels`` holds the folders of the runs. With it a later job can go on from where this one ends.
    """

    levels: list[list[str]] = field(default_factory=list)
    runs_per_level: int = 3

    def _write(self, lines: DataFrame, level: int) -> None:
        path = run_dir(lines.sparkSession, f"line_runs_{level}")
        lines.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` (line, id), each at most once in it, that no run has yet."""
        spark = batch.sparkSession
        new = batch
        for path in sum(self.levels, []):
            seen = spark.read.schema(batch.schema).parquet(path).select("line")
            new = new.join(seen.hint("merge"), "line", "left_anti")
        self._write(new.select(*batch.columns), 0)
        for level, full in enumerate(self.levels):
            if len(full) > self.runs_per_level:
                self.levels[level] = []
                self._write(spark.read.schema(batch.schema).parquet(*full).repartition("line"), level + 1)

    def lines(self, like: DataFrame) -> DataFrame:
        """All runs together, with the columns of ``like``."""
        runs = [like.sparkSession.read.schema(like.schema).parquet(p) for p in sum(self.levels, [])]
        return reduce(DataFrame.unionByName, runs, like.limit(0))


def _batch_of(ids: DataFrame, batches: int) -> Column:
    """Number of the batch of each ``id``, from 0 for the largest ids; batches are about equal."""
    shares = [i / batches for i in range(1, batches)]
    bounds = ids.agg(F.percentile_approx("id", shares)).first()[0] or []
    return sum((F.when(F.col("id") <= bound, 1).otherwise(0) for bound in set(bounds)), F.lit(0))


def _without(lines: Column, places: Column) -> Column:
    """``lines`` without those at ``places`` (from 0, ascending), joined by line ends.

    Whole stretches between two places are copied, so the time grows with the length of the text.
    """
    places = places.cast("array<int>")

    def joined(all_lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), places)
        after = F.concat(places, F.array(F.size(all_lines)))
        kept = F.zip_with(before, after, lambda a, b: F.slice(all_lines, a + 2, b - a - 1))
        return F.array_join(F.flatten(kept), "\n")

    # As the element of an array the lines are split once, not once for every stretch.
    return F.transform(F.array(lines), joined)[0]


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    runs: LineRuns | None = None,
) -> DataFrame:
    """``docs`` with a column ``kept``: ``text`` without repeated lines, ``n_lines``, ``n_dropped``.

    Lines count as equal when they are so without surrounding ASCII white space and in lower case
    (A-Z). Those of at least ``min_length`` characters that are in at least ``min_documents``
    documents are dropped, all but those in the document with the largest ``key``, a whole number.
    ``runs`` holds lines that earlier calls kept: they are dropped wherever they occur, and the
    lines that this call keeps are added.

    A null or empty text is one empty line. A document without a key comes before all others. Rows
    that repeat a key count as documents of their own, and keep a line together. A column called
    ``kept`` is replaced.
    """
    runs = LineRuns() if runs is None else runs
    rows = packed(
        docs,
        F.coalesce(F.col(key).cast("long"), F.lit(_BEFORE_ALL)).alias("id"),
        F.xxhash64(text).alias("version"),
        F.col(text).alias("text"),
    )
    hashed = stored(
        rows.select("id", "version", line_hashes(F.col("text"), min_length).alias("lines")),
        "line_hashes",
    )
    once = F.array_distinct(F.array_compact("lines"))
    holders = (
        hashed.select("id", _batch_of(hashed, batches).alias("batch"), F.explode(once).alias("line"))
        .groupBy("line", "batch")
        .agg(F.max("id").alias("id"), F.count("*").alias("documents"))
    )
    found = F.sum("documents").over(Window.partitionBy("line"))
    repeated = stored(
        holders.withColumn("found", found).where(F.col("found") >= min_documents).select("line", "id", "batch"),
        "repeated_lines",
    )
    for batch in range(batches):
        runs.add(repeated.where(F.col("batch") == batch).select("line", "id"))

    owners = runs.lines(repeated.select("line", "id")).withColumnRenamed("id", "owner")
    dropped = (
        hashed.select("id", "version", F.posexplode("lines").alias("place", "line"))
        .join(owners, "line")
        .where("id != owner")
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    places = F.coalesce("places", F.array().cast("array<int>"))
    lines = _lines(F.col("text"))
    kept = F.struct(
        F.when(F.size(places) == 0, F.coalesce("text", F.lit("")))
        .otherwise(_without(lines, places))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(places).cast("long").alias("n_dropped"),
    )
    return unpacked(rows.join(dropped, ["id", "version"], "left"), "kept", kept)
