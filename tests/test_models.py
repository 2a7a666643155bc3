"""Models on a planted signal: every classifier learns it, tuning changes only its own parameter."""

import random

import pytest
from pyspark.sql import functions as F

from textsignal.functions.hashing import fold_of, split_side
from textsignal.operators import features as ft
from textsignal.operators import metrics
from textsignal.operators import models as md
from textsignal.operators.forecast import backtest
from textsignal.operators.tuning import cross_validate

KEY = ["date_stock", "move"]


@pytest.fixture(scope="module")
def planted(spark):
    """Invented daily documents: up days mention 'surge', down days 'slump', plus shared noise."""
    rng = random.Random(3)
    noise = ["market", "today", "shares", "volume", "trading", "index", "fund", "rates"]
    rows = []
    for i in range(240):
        label = i % 2
        words = [rng.choice(noise) for _ in range(12)] + ["surge" if label else "slump"] * 3
        rng.shuffle(words)
        move = 1.0 + i / 100 if label else -1.0 - i / 100
        rows.append((f"2020-{1 + i // 28:02d}-{1 + i % 28:02d}", move, label, " ".join(words)))
    docs = spark.createDataFrame(rows, "d string, move double, label int, comment string")
    docs = docs.select(F.to_date("d").alias("date_stock"), "move", "label", "comment")
    docs = docs.withColumn("side", split_side(F.col("date_stock")))
    return docs.withColumn("fold", F.when(F.col("side") == "train", fold_of(F.col("date_stock"))))


@pytest.fixture(scope="module")
def featurized(planted):
    train = planted.where(F.col("side") == "train")
    chain = ft.fit_feature_chain(train, KEY)
    return chain.transform(planted).cache()


@pytest.mark.parametrize("name", sorted(md.MODELS))
def test_every_model_learns_a_planted_signal(featurized, name):
    factory = md.MODELS[name][0]
    train = featurized.where(F.col("side") == "train")
    test = featurized.where(F.col("side") == "test")
    model = factory().fit(train)
    scored = md.score(model, test, KEY)
    assert metrics.accuracy(scored).first()["accuracy"] > 0.5
    again = md.score(factory().fit(train), test, KEY)
    assert sorted(scored.collect()) == sorted(again.collect())


def test_feature_vocabulary_comes_from_training_documents(spark):
    docs = spark.createDataFrame(
        [("a", "alpha beta", "train"), ("b", "alpha gamma", "train"), ("c", "delta delta", "test"), ("d", "delta the", "test")],
        "k string, comment string, side string",
    )
    vocab = ft.vocabulary(ft.document_terms(docs.where(F.col("side") == "train"), ["k"]))
    assert [r["term"] for r in vocab.collect()] == ["alpha"]


def test_vocabulary_cap_keeps_most_frequent_terms(spark):
    rows = [("d1", "xa xa xa yb yb zc"), ("d2", "xa xa xa yb yb zc wd"), ("d3", "yb wd ve the")]
    docs = spark.createDataFrame(rows, "k string, comment string")
    vocab = ft.vocabulary(ft.document_terms(docs, ["k"]), vocab_size=2)
    assert sorted(r["term"] for r in vocab.collect()) == ["xa", "yb"]
    vocab = ft.vocabulary(ft.document_terms(docs, ["k"]), vocab_size=3)
    # wd and zc tie on occurrences at the cut; the smaller term stays.
    assert sorted(r["term"] for r in vocab.collect()) == ["wd", "xa", "yb"]


@pytest.mark.parametrize("name", ["naive_bayes", "decision_tree"])
def test_tuning_varies_only_its_own_parameter(featurized, name):
    train = featurized.where(F.col("side") == "train")
    test = featurized.where(F.col("side") == "test")
    result = cross_validate(name, train, test, grid=md.MODELS[name][3][:3] if name == "naive_bayes" else [2, 3])
    assert sum(1 for row in result.grid if row[2]) == 1
    chosen = [row for row in result.grid if row[2]][0]
    assert chosen[3] is not None and 0.0 <= chosen[3] <= 1.0
    assert all(row[3] is None for row in result.grid if not row[2])
    assert len(result.fold_scores) == 3 * len(result.grid)
    with pytest.raises(TypeError):
        md.MODELS["random_forest"][0](smoothing=1.0)


def test_backtest_of_rises_falls_and_no_days(spark):
    rows = [(3, 10.0, 1.0), (1, -50.0, 0.0), (2, 20.0, 1.0), (4, -10.0, 1.0), (5, None, 1.0)]
    frame = spark.createDataFrame(rows, "at int, move double, prediction double")
    found = {r.strategy: [round(v, 9) for v in r[1:]] for r in backtest(frame, "at").collect()}
    followed, held = 1.2 * 1.1 * 0.9, 0.5 * 1.2 * 1.1 * 0.9
    assert found["forecast"] == [4, 3, round(100 * (followed - 1), 9), 10.0]
    assert found["hold"] == [4, 4, round(100 * (held - 1), 9), 50.0]
    assert {tuple(r) for r in backtest(frame.limit(0), "at").collect()} == {("forecast", 0, 0, 0, 0), ("hold", 0, 0, 0, 0)}
