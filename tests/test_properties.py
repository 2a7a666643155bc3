"""Properties: results that must not depend on partitioning, grid size or sampling."""

import string

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from textsignal.functions.hashing import split_side
from textsignal.operators.bloom import BloomSpec, build, might_contain
from textsignal.operators.indexing import dense_index, running_total

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

words = st.text(alphabet=string.ascii_lowercase + string.digits, min_size=1, max_size=6)


@SETTINGS
@given(st.sets(words, min_size=1, max_size=60))
def test_dense_index_matches_sorted_order(spark, vocab):
    df = spark.createDataFrame([(w,) for w in vocab], "word string")
    got = {r["word"]: r["idx"] for r in dense_index(df, "word").collect()}
    assert got == {w: i + 1 for i, w in enumerate(sorted(vocab, key=lambda s: s.encode()))}


id_sets = st.lists(st.sets(st.integers(1, 30), min_size=1, max_size=8), min_size=2, max_size=12)


def _sets_frame(spark, test_sets, train_sets):
    rows = [("T", f"2016-01-{i + 1:02d}", i % 2, "test", sorted(s)) for i, s in enumerate(test_sets)]
    rows += [("R", f"2010-01-{i + 1:02d}", i % 2, "train", sorted(s)) for i, s in enumerate(train_sets)]
    df = spark.createDataFrame(rows, "edition string, d string, label int, side string, ids array<bigint>")
    return df.select("edition", F.to_date("d").alias("day"), "label", "side", "ids")


@SETTINGS
@given(st.sets(words, min_size=1, max_size=80), st.sets(words, max_size=80))
def test_bloom_filter_has_no_false_negatives(spark, members, others):
    keys = spark.createDataFrame([(w,) for w in members], "id string")
    spec = BloomSpec.for_keys(len(members))
    bloom = build(keys, "id", spec)
    probe = spark.createDataFrame([(w,) for w in members | others], "id string")
    passed = {r["id"] for r in might_contain(probe, "id", bloom, spec).collect()}
    assert members <= passed


def test_split_is_disjoint_complete_and_partition_free(spark):
    days = spark.range(2000).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    one = days.repartition(1).select("d", split_side(F.col("d")).alias("s"))
    many = days.repartition(7).select("d", split_side(F.col("d")).alias("s"))
    assert sorted(one.collect()) == sorted(many.collect())
    counts = {r["s"]: r["count"] for r in one.groupBy("s").count().collect()}
    assert set(counts) == {"train", "test"} and sum(counts.values()) == 2000
    assert 0.65 < counts["train"] / 2000 < 0.75


def test_results_ignore_partitioning(spark, data_root):
    from textsignal.operators import headlines as hl
    from textsignal.operators import lexicon as lx
    from textsignal.sources.tables import read_table

    headlines = read_table(spark, f"{data_root}/sf0.001", "headline_days")
    a = lx.fit_lexicon(hl.train_tokens(hl.tokens(headlines.repartition(1))))
    b = lx.fit_lexicon(hl.train_tokens(hl.tokens(headlines.repartition(9))))
    assert sorted(a.collect()) == sorted(b.collect())
    w = Window.orderBy("word")
    assert a.select(F.row_number().over(w)).count() == a.count()


@SETTINGS
@given(st.dictionaries(st.floats(0, 1), st.integers(0, 9), max_size=40))
def test_running_total_matches_a_plain_sum(spark, values):
    df = spark.createDataFrame(list(values.items()), "score double, n int")
    got = {r["score"]: r["below"] for r in running_total(df, "score", "n", "below").collect()}
    assert got == {s: sum(n for t, n in values.items() if t < s) for s in values}
