"""The five MLlib classifiers and a uniform scoring of their test predictions."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def naive_bayes(smoothing: float = 1.0):
    """Multinomial naive Bayes on the (always sparse) count vectors.

    Sparse input matters for smoothing 0: terms absent from a document then add
    nothing instead of 0 x -inf.
    """
    return NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="counts")


def logistic_regression(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8):
    """Binary elastic-net logistic regression with intercept, standardised features."""
    return LogisticRegression(
        maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, featuresCol="counts"
    )


def random_forest(trees: int = 10, depth: int = 5, seed: int = SEED):
    """Random forest with Gini impurity and a fixed seed."""
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, impurity="gini", seed=seed, featuresCol="counts"
    )


def decision_tree(max_depth: int = 3):
    """One classification tree with Gini impurity."""
    return DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", featuresCol="counts")


def linear_svc(max_iter: int = 10, reg: float = 0.1):
    """Linear support-vector classifier (hinge loss, intercept); margins, no probabilities."""
    return LinearSVC(maxIter=max_iter, regParam=reg, featuresCol="counts")


# Model name -> (factory, tuned parameter name, default value, grid of values).
MODELS = {
    "naive_bayes": (naive_bayes, "smoothing", 1.0, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0, 1.5, 2.0]),
    "logistic_regression": (logistic_regression, "reg", 0.3, [0.01, 0.1, 0.3]),
    "random_forest": (random_forest, "trees", 10, [5, 10, 20]),
    "decision_tree": (decision_tree, "max_depth", 3, [2, 3, 5]),
    "linear_svc": (linear_svc, "reg", 0.1, [0.01, 0.1, 1.0]),
}


def score(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted model: kept columns, label if known, prediction, and probability or margin."""
    out = model.transform(df)
    if "probability" in out.columns:
        extra = vector_to_array("probability")[1].alias("probability")
    else:
        extra = vector_to_array("rawPrediction")[1].alias("margin")
    label = ["label"] if "label" in df.columns else []
    return out.select(*keep, *label, F.col("prediction").cast("double").alias("prediction"), extra)
