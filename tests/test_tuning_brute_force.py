"""Naive Bayes cross-validation against a brute-force numpy version on the same features."""

import math

import numpy as np
import pytest

from textsignal.plans import ml


def _auc_hard(labels, preds):
    labels, preds = np.asarray(labels), np.asarray(preds)
    pos, neg = labels == 1, labels == 0
    if not pos.any() or not neg.any():
        return None
    return ((preds[pos] == 1).mean() + (preds[neg] == 0).mean()) / 2


def _fit(x, y, s):
    prior = np.array([math.log((np.sum(y == c) + s) / (len(y) + 2 * s)) for c in (0, 1)])
    with np.errstate(divide="ignore"):
        weights = []
        for c in (0, 1):
            n_cw = x[y == c].sum(axis=0)
            weights.append(np.log(n_cw + s) - math.log(n_cw.sum() + s * x.shape[1]))
    return prior, np.array(weights)


def _predict(model, x):
    prior, weights = model
    out = []
    for row in x:
        present = row > 0
        joint = [prior[c] + float(np.sum(row[present] * weights[c][present])) for c in (0, 1)]
        out.append(1 if joint[1] > joint[0] else 0)
    return np.array(out)


def test_cv_naive_bayes_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, featurized = ml.featurized_documents(spark, folder)
    rows = featurized.select("label", "side", "fold", "counts").collect()
    train = [r for r in rows if r["side"] == "train"]
    test = [r for r in rows if r["side"] == "test"]
    x = np.array([r["counts"].toArray() for r in train])
    y = np.array([r["label"] for r in train])
    folds = np.array([r["fold"] for r in train])
    x_test = np.array([r["counts"].toArray() for r in test])
    y_test = np.array([r["label"] for r in test])

    expected = {}
    for s in [0.0, 0.2, 0.4, 0.6, 0.8, 1.0, 1.5, 2.0]:
        scores = []
        for f in range(3):
            model = _fit(x[folds != f], y[folds != f], s)
            scores.append(_auc_hard(y[folds == f], _predict(model, x[folds == f])))
        present = [v for v in scores if v is not None]
        expected[s] = sum(present) / len(present) if present else None

    got = {r["smoothing"]: r for r in ml.cv_naive_bayes(spark, folder).collect()}
    assert set(got) == set(expected)
    for s, mean in expected.items():
        assert got[s]["mean_auc"] == pytest.approx(mean, abs=1e-9)
    best = max(expected, key=lambda s: (expected[s], -s))
    assert [s for s, r in got.items() if r["chosen"]] == [best]
    refit = _fit(x, y, best)
    assert got[best]["test_auc"] == pytest.approx(_auc_hard(y_test, _predict(refit, x_test)), abs=1e-9)
