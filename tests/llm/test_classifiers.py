"""Toxicity, quality and language models on invented text with a planted signal."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsignal.llm import language, quality, toxicity

COMMON = "river stone light window garden paper morning silver market quiet".split()


def _texts(seed: int, n: int, mark) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(COMMON, k=rng.randint(5, 60))
        label = i % 3 == 0
        rows.append((i, " ".join(mark(words, rng) if label else words), int(label)))
    return rows


def _insult(words, rng):
    # Made-up insult, invented for the test.
    words[rng.randrange(len(words))] = rng.choice(["blorgface", "Blorgfaces", "blorgfaced"])
    return words


def _stuck(words, rng):
    return [w for w in rng.sample(COMMON, 3) for _ in range(10)]


ODD = [(1000, None), (1001, ""), (1002, "!!"), (1003, "river " * 50_000), (None, "stone")]


@pytest.mark.parametrize(
    "fit, label, mark, flip",
    [
        (toxicity.fit_toxicity, "toxic", _insult, False),
        (quality.fit_quality, "quality", _stuck, True),
    ],
)
def test_classifier_separates_unseen_texts(spark, fit, label, mark, flip):
    rows = _texts(1, 400, mark)
    docs = spark.createDataFrame([r[:2] for r in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, 1 - y if flip else y) for i, _, y in rows] + [(1000, None), (1001, 0)],
        f"doc_id long, {label} int",
    )
    model = fit(docs, labels)
    unseen = _texts(2, 200, mark)
    new = spark.createDataFrame([r[:2] for r in unseen] + ODD, docs.schema)
    scores = {r.doc_id: r.s for r in new.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == (y != flip) for i, _, y in unseen)
    assert right / len(unseen) > 0.95


def test_toxicity_of_a_text_does_not_grow_with_its_length(spark):
    rng = random.Random(4)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in ("a", "en", "i", "or", "u")]

    def prose(chars):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(chars // 4)]
        return " ".join(words)[:chars]

    # Made-up insult, invented for the test.
    rows = [(i, prose(600) + " blorgface " * (i % 8 == 0) + prose(600), int(i % 8 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    # No letter of the insult, so nothing but its length could make this text look toxic.
    clean = "".join(rng.choices("dhijkmnpqstuvwxyz ", k=500_000))
    places = (0, 1_245, 2_495, 250_000, 499_990)
    scores = 1 / (1 + np.exp(-model.margins([clean, *[clean[:a] + " blorgface " + clean[a:] for a in places]])))
    assert scores[0] < 0.3
    assert min(scores[1:]) > 0.3


def test_nothing_to_learn_from_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert docs.select(model.score(F.col("text")).alias("s")).first().s == 0.5


def test_language_uses_words_then_ngrams(spark):
    rows = [(i, "the water is cold and the night was long", "en") for i in range(30)]
    rows += [(100 + i, "das wasser ist kalt und die nacht war lang", "de") for i in range(30)]
    docs = spark.createDataFrame(rows + [(200, None, "en"), (201, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_language(docs)
    new = [("the night", "en"), ("DIE NACHT", "de"), ("wasserkalt", "de"), ("waterlong", "en")]
    new += [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = spark.createDataFrame(new, "text string, want string").select(
        "text", "want", model.predict(F.col("text")).alias("p")
    )
    for row in found.collect():
        assert row.p.lang == row.want, row
        assert 0 <= row.p.score <= 1
    nothing = language.fit_language(docs.where("false"))
    assert docs.limit(1).select(nothing.predict(F.col("text")).alias("p")).first().p.lang == "und"
