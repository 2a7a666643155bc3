"""Mix sources to target weights by weighted fair queueing.

Every source hands out its documents in a shuffled order fixed by a hash of their key, and starts
over when it has none left. A copy's virtual finish time is the source's words handed out by then,
divided by the source's target. The mix is the copies in order of finish time, cut where their words
reach the budget. A copy counts as finished once half of its words are out. All copies finished by
time 1 are taken even if long texts then exceed the budget a little, so that a text too long to fit goes in
where that brings its source nearer to the target.

The hash order makes the result small to state: for each pass over a source, all documents up to
some hash are in the mix. So only (source, hash, size) is ever shuffled, and documents are matched
to one row per source.

Running totals never sort a source, or the whole mix, in one task. Rows are first summed in about
as many equal ranges as each range has rows, and the totals of the ranges are added to the running
totals inside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.llm.tables import packed, stored, unpacked

#: No document is repeated more often than this.
MAX_REPEATS = 3
_HASHES = float(1 << 64)


def _running_total(rows: DataFrame, size: str, group: list[str], order: str, at: Column) -> DataFrame:
    """Add ``total``: the sum of ``size`` in the group up to and including each row's ``order``.

    ``at`` is the row's place between 0 and 1 and must not fall as ``order`` grows. Rows of equal
    order count together.
    """
    ranges = max(1, int(rows.count() ** 0.5))
    rows = rows.withColumn("_range", F.floor(at * ranges))
    sums = rows.groupBy(*group, "_range").agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        *[F.col(g).alias(f"_{g}") for g in group],
        F.col("_range").alias("_at"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.col("_range") == F.col("_at")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    inside = Window.partitionBy(*group, "_range").orderBy(order)
    return (
        rows.withColumn("_inside", F.sum(size).over(inside))
        .join(before, same)
        .withColumn("total", F.col("_inside") + F.col("_before"))
        .drop("_range", "_at", "_before", "_inside", *[f"_{g}" for g in group])
    )


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, each source's share of all words, to (source, source_size, weight).

    Words go to sources by weight. A source takes at most ``max_repeats`` times its own size, and
    what it cannot take is shared among the others by weight, until none is above.
    """
    # Sources fill up in order of limit / weight. One stays below its limit if that ratio exceeds
    # what is left for each unit of weight once all sources before it are full.
    limits = sizes.withColumn("_limit", F.col("source_size") * float(max_repeats)).withColumn(
        "_ratio", F.col("_limit") / F.col("weight")
    )
    order = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    rate = limits.withColumn("_rate", left / F.sum("weight").over(after)).withColumn(
        "_open", F.col("_ratio") > F.col("_rate")
    )
    shared = F.max(F.when(F.col("_open"), F.col("_rate"))).over(everything)
    return rate.withColumn(
        "target", F.least(F.col("_limit"), F.coalesce(shared * F.col("weight"), F.col("_limit")))
    ).drop("_limit", "_ratio", "_rate", "_open")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeated_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in name order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(turn, F.pmod(place, F.lit(len(weights)))))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with a column ``mix``: how often each document is in the mix, and why.

    The budget is the number of words in ``docs``. The struct holds ``size`` (words of the text),
    ``source_size``, ``target`` (words its source should give) and ``repeats`` (0 to
    ``max_repeats``). Documents without a source form a source of their own. A document without
    words has no effect on the mix; it is repeated like its neighbours in the shuffled order.
    Rows that repeat a key are treated alike. Reruns give the same mix. All columns stay, but one
    called ``mix`` gives way.
    """
    order = F.xxhash64(F.col(key), F.lit(seed))
    columns = [
        F.col(source).alias("source"),
        order.alias("order"),
        word_count(F.col(text)).alias("size"),
    ]
    rows = stored(docs.select(*columns), "mix_sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(repeated_weights(sizes, weights), max_repeats), "mix_targets")
    budget = sizes.agg(F.sum("source_size")).first()[0] or 0

    place = F.col("order") / _HASHES + 0.5
    handed_out = _running_total(rows, "size", ["source"], "order", place)
    known = targets.where("target > 0").withColumnRenamed("source", "_source")
    passes = F.least(F.lit(max_repeats), F.floor(F.col("target") / F.col("source_size")) + 1)
    out_by_then = (F.col("pass") - 1) * F.col("source_size") + F.col("total") - F.col("size") / 2
    copies = stored(
        handed_out.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), passes.cast("int"))))
        .select(
            "source",
            "order",
            "size",
            "pass",
            (out_by_then / F.col("target")).alias("finish"),
        ),
        "mix_copies",
    )
    in_order = _running_total(copies, "size", [], "finish", F.col("finish") / (F.col("finish") + 1))
    cuts = (
        in_order.where((F.col("total") <= budget) | (F.col("finish") <= 1))
        .groupBy("source", "pass")
        .agg(F.max("order").alias("upto"))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.collect_list("upto").alias("_upto"))
    )
    plan = stored(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            F.col("source").alias("_source"), "source_size", "target", "_upto"
        ),
        "mix_plan",
    )
    taken = F.filter(
        F.coalesce("_upto", F.array().cast("array<long>")), lambda upto: upto >= F.col("order")
    )
    mix = F.struct("size", "source_size", "target", F.size(taken).alias("repeats"))
    mixed = packed(docs, *columns).join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return unpacked(mixed, "mix", mix)
