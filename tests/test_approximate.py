"""Approximate queries measured against their exact counterparts."""

import math

from pyspark.sql import functions as F

from textsignal.operators import lsh
from textsignal.plans import forum, headlines


def test_lsh_recall_and_exactness(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = headlines.jaccard_nearest(spark, folder).groupBy("edition", "day").agg(
        F.max("jaccard").alias("best")
    )
    approx = headlines.jaccard_lsh(spark, folder)
    rows = exact.join(approx, ["edition", "day"], "left").collect()
    assert all(r["jaccard"] is None or r["jaccard"] <= r["best"] + 1e-12 for r in rows)
    high = [r for r in rows if r["best"] >= 0.5]
    found = [r for r in high if r["jaccard"] is not None and abs(r["jaccard"] - r["best"]) < 1e-12]
    assert not high or len(found) >= 0.9 * len(high)
    again = headlines.jaccard_lsh(spark, folder)
    assert sorted(approx.collect()) == sorted(again.collect())


def test_lsh_shuffles_no_candidate_pairs_and_keeps_the_earliest(spark):
    rows = [("A", "2016-01-01", "test", [1, 2, 3]), ("A", "2016-01-02", "test", [7, 8])]
    rows += [(e, d, "train", [1, 2, 3]) for e, d in (("C", "2010-01-02"), ("B", "2010-01-02"), ("A", "2010-01-03"))]
    sets = spark.createDataFrame(rows, "edition string, d string, side string, ids array<bigint>").select(
        "edition", F.to_date("d").alias("day"), F.lit(1).alias("label"), "side", "ids"
    )
    found = lsh.nearest_candidates(sets)
    assert [(r.edition, str(r.day), r.train_edition, str(r.train_day), r.jaccard) for r in found.collect()] == [
        ("A", "2016-01-01", "B", "2010-01-02", 1.0)
    ]
    # Candidates are found and scored within a cell, not joined pair by pair.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_bloom_filter_keeps_every_thread_row_and_whole_threads(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = forum.thread_filter(spark, folder)
    approx = forum.bloom_thread_filter(spark, folder)
    assert exact.join(approx, "_c0", "left_anti").count() == 0
    extra_ids = approx.join(exact, "_c0", "left_anti").select("id").distinct()
    posts = spark.read.parquet(f"{folder}/forum_posts.parquet")
    # Extra rows come as whole threads, and only a tiny share of other threads may pass.
    whole = posts.dropDuplicates(["_c0"]).join(extra_ids, "id").count()
    assert whole == approx.join(exact, "_c0", "left_anti").count()
    others = posts.select("id").distinct().count() - exact.select("id").distinct().count()
    assert extra_ids.count() <= math.ceil(1e-6 * others)
