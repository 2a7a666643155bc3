"""Classifier queries and the suite's written tables, held against each other and their laws."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import functions as F

from textsignal.operators import features as ft
from textsignal.operators import models as md
from textsignal.operators.term_bayes import fit_term_bayes
from textsignal.plans import forum, headlines, ml

KEY = ["date_stock", "move"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def test_labels(spark, folder):
    docs = ml.documents(spark, folder).where("side = 'test'")
    return {(r.date_stock, r.move): r.label for r in docs.collect()}


@pytest.mark.parametrize(
    "query", [ml.logistic_regression, ml.random_forest, ml.decision_tree], ids=lambda q: q.__name__
)
def test_probabilistic_classifiers_score_every_test_document(spark, folder, test_labels, query):
    rows = query(spark, folder).collect()
    assert {(r.date_stock, r.move): r.label for r in rows} == test_labels
    assert len(rows) == len(test_labels)
    for r in rows:
        assert 0 <= r.probability <= 1
        assert r.probability == 0.5 or r.prediction == float(r.probability > 0.5)


def test_linear_svc_predicts_by_the_sign_of_its_margin(spark, folder, test_labels):
    rows = ml.linear_svc(spark, folder).collect()
    assert {(r.date_stock, r.move): r.label for r in rows} == test_labels
    assert all(r.prediction == float(r.margin > 0) for r in rows)


@pytest.fixture(scope="module")
def cv_scores(spark, folder):
    return ml.classifier_cv_scores(spark, folder).collect()


def test_cv_scores_cover_every_model_value_and_fold(spark, folder, cv_scores):
    expected = {(m, float(v), f) for m, (*_, grid) in md.MODELS.items() for v in grid for f in range(3)}
    assert {(r.model, r.value, r.fold) for r in cv_scores} == expected
    assert len(cv_scores) == len(expected)
    folds = {r.fold: r.n for r in ml.fold_assignment(spark, folder).groupBy("fold").agg(F.count("*").alias("n")).collect()}
    assert all(r.n == folds.get(r.fold, 0) for r in cv_scores)
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in cv_scores)


@pytest.mark.parametrize("name", sorted(set(md.MODELS) - {"naive_bayes"}))
def test_tuned_queries_report_the_mean_of_the_fold_scores(spark, folder, cv_scores, name):
    rows = getattr(ml, f"cv_{name}")(spark, folder).collect()
    assert len(rows) == len(md.MODELS[name][3]) and sum(r.chosen for r in rows) == 1
    for row in rows:
        scores = [r.auc for r in cv_scores if (r.model, r.value) == (name, float(row[0])) and r.auc is not None]
        assert row.mean_auc == pytest.approx(sum(scores) / len(scores))
        assert (row.test_auc is not None) == row.chosen
    best = max(r.mean_auc for r in rows)
    assert next(r for r in rows if r.chosen).mean_auc == best


def test_suite_saves_models_that_score_texts_as_they_scored_counts(spark, folder, test_labels, tmp_path):
    chain, featurized = ml.featurized_documents(spark, folder)
    summary, scores = ml.run_classifier_suite(spark, chain, featurized, str(tmp_path / "suite"))
    assert {r.model for r in summary.collect()} == set(md.MODELS)
    assert all(r.n_test == len(test_labels) for r in summary.collect())
    assert scores.count() == sum(3 * len(grid) for *_, grid in md.MODELS.values())

    # The saved chain reads whole day texts; the suite counted terms of single comments.
    chain = PipelineModel.load(str(tmp_path / "suite/feature_chain"))
    model = NaiveBayesModel.load(str(tmp_path / "suite/models/naive_bayes"))
    texts = forum.topic_corpus(spark, folder)
    by_text = {(r.date_stock, r.move): r for r in model.transform(chain.transform(texts)).collect()}
    by_counts = model.transform(featurized).collect()
    assert len(by_counts) == len(by_text)
    for row in by_counts:
        other = by_text[row.date_stock, row.move]
        assert row.counts == other.counts
        assert row.prediction == other.prediction


def test_model_comparison_agrees_with_the_single_classifiers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.method: r for r in ml.model_comparison(spark, folder).collect()}
    assert set(rows) == {"word_score", "nearest_day", "naive_bayes"}
    word_score = headlines.lexicon_accuracy(spark, folder).first()
    assert (rows["word_score"].n, rows["word_score"].correct) == (word_score.n, word_score.correct)
    nearest = headlines.jaccard_accuracy(spark, folder).first()
    assert (rows["nearest_day"].n, rows["nearest_day"].correct) == (nearest.pairs, nearest.correct)


def test_groups_learn_apart(spark):
    """Made-up documents: 'gain' means up for stock A and down for stock B; C has no training day."""
    rows = [
        (stock, day, int((stock == "A") == (word == "gain")), word)
        for stock in "AB"
        for day, word in enumerate(["gain", "gain", "loss", "loss"])
    ]
    docs = spark.createDataFrame(rows, "stock string, day int, label int, text string")
    counts = ft.document_terms(docs, ["stock", "day"], "text")
    model = fit_term_bayes(docs, counts, ["stock", "day"], ["stock"])
    new = spark.createDataFrame([("A", 9, "gain"), ("B", 9, "gain"), ("C", 9, "gain")], "stock string, day int, text string")
    scored = model.predict(new, ft.document_terms(new, ["stock", "day"], "text"), ["stock", "day"])
    found = {r.stock: (r.prediction, round(r.probability, 3)) for r in scored.collect()}
    assert found["A"] == (1.0, 0.75) and found["B"] == (0.0, 0.25) and found["C"] == (0.0, 0.5)
