"""Small worked examples with hand-checked answers, and one test per deliberate behaviour."""

import math

import pytest
from pyspark.sql import functions as F

from textsignal.functions.hashing import seeded_unit
from textsignal.functions.text import HEADLINE_SLOTS, strip_punctuation
from textsignal.operators import headlines as hl
from textsignal.operators import lexicon as lx
from textsignal.operators import metrics

# Seven invented news days around the split day; top1 counts twice, b'' wrappers leave "b".
NEWS_DAYS = [
    ("2015-09-14", 1, "b'Stocks rally'", "b'Oil gains, stocks up'"),
    ("2015-09-15", 0, "b'Stocks fall'", "b'Oil war fears'"),
    ("2015-09-16", 1, "b'Peace rally'", None),
    ("2015-09-17", 1, "Rally in oil", "Stocks up"),
    ("2015-09-18", 0, "War fears", "Oil"),
    ("2015-09-21", 1, "Unknown words", None),
    ("2015-09-22", 0, "b''", None),
]


@pytest.fixture(scope="module")
def news(spark):
    rows = [("E1", d, label, t1, t2, *([None] * 23)) for d, label, t1, t2 in NEWS_DAYS]
    schema = "edition string, date string, label int, " + ", ".join(f"{c} string" for c in HEADLINE_SLOTS)
    return spark.createDataFrame(rows, schema)


def test_lexicon_golden(news):
    tokens = hl.tokens(news)
    lexicon = lx.fit_lexicon(hl.train_tokens(tokens), above=1)
    got = {r["word"]: (r["up"], r["down"], round(r["score"], 6)) for r in lexicon.collect()}
    assert got == {
        "fall": (0, 2, -0.5),
        "oil": (1, 1, -0.5),
        "peace": (2, 0, 0.5),
        "rally": (4, 0, 0.5),
        "stocks": (3, 2, -0.287682),
    }


def test_day_scores_and_accuracy(news):
    tokens = hl.tokens(news)
    lexicon = lx.fit_lexicon(hl.train_tokens(tokens), above=1)
    scored = lx.token_scores(hl.test_tokens(tokens), lexicon)
    preds = lx.predict(lx.document_scores(scored, hl.DOC_KEY))
    got = {str(r["day"]): (round(r["score"], 6), r["prediction"]) for r in preds.collect()}
    # 09-22 has no word at all and is absent; 09-21 has only unknown words and scores 0.
    assert got == {
        "2015-09-17": (-0.287682, 0),
        "2015-09-18": (-0.5, 0),
        "2015-09-21": (0.0, 0),
    }
    acc = metrics.accuracy(preds).first()
    assert (acc["n"], acc["correct"]) == (3, 1)


def test_empty_test_side_gives_null_accuracy(news):
    train_only = news.where(F.col("date") < "2015-09-17")
    tokens = hl.tokens(train_only)
    lexicon = lx.fit_lexicon(hl.train_tokens(tokens), above=1)
    preds = lx.predict(lx.document_scores(lx.token_scores(hl.test_tokens(tokens), lexicon), hl.DOC_KEY))
    row = metrics.accuracy(preds).first()
    assert row["n"] == 0 and row["accuracy"] is None


def test_strip_punctuation_example(spark):
    df = spark.createDataFrame([("s&p500 up!,don't sell",), ('a"b`c',)], "t string")
    got = [r[0] for r in df.select(strip_punctuation(F.col("t"))).collect()]
    assert got == ["sp500 up dont sell", "a b`c"]


def test_auc_hard_example(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)], "label int, prediction int")
    assert round(metrics.auc_hard(df).first()["auc_hard"], 6) == 0.583333
    one_class = spark.createDataFrame([(1, 1), (1, 0)], "label int, prediction int")
    assert metrics.auc_hard(one_class).first()["auc_hard"] is None


def test_auc_scores_counts_ties_half(spark):
    df = spark.createDataFrame(
        [(1, 0.9, 1.0), (1, 0.5, 1.0), (0, 0.5, 0.0), (0, 0.1, 0.0)],
        "label int, probability double, prediction double",
    )
    row = metrics.auc_scores(df).first()
    assert row["auc_scores"] == pytest.approx((1 + 1 + 0.5 + 1) / 4)
    assert row["accuracy"] == 1.0


def test_seeded_unit_example(spark):
    assert spark.range(1).select(seeded_unit(F.lit("7"))).first()[0] == 1409445407


def test_naive_bayes_weights(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors

    rows = [
        (1.0, Vectors.sparse(2, {0: 2.0})),
        (1.0, Vectors.sparse(2, {0: 3.0, 1: 1.0})),
        (0.0, Vectors.sparse(2, {1: 2.0})),
        (0.0, Vectors.sparse(2, {0: 1.0, 1: 3.0})),
        (0.0, Vectors.sparse(2, {1: 1.0})),
    ]
    df = spark.createDataFrame(rows, ["label", "counts"])
    model = NaiveBayes(smoothing=1.0, featuresCol="counts").fit(df)
    assert list(model.pi) == pytest.approx([math.log(4 / 7), math.log(3 / 7)])
    theta = model.theta.toArray()
    assert list(theta[0]) == pytest.approx([math.log(2 / 9), math.log(7 / 9)])
    assert list(theta[1]) == pytest.approx([math.log(3 / 4), math.log(1 / 4)])


def test_nan_and_flat_moves(spark):
    from textsignal.operators.threads import direction_label

    df = spark.createDataFrame([(0.0,), (float("nan"),), (None,), (0.01,), (-0.5,)], "m double")
    assert [r[0] for r in df.select(direction_label(F.col("m"))).collect()] == [0, None, None, 1, 0]
