"""Cross-validation of one model parameter over folds given by a column.

Folds come from a seeded hash of the document key (not a random sample), so they
do not depend on partitioning. Every (grid value, fold) fit is an ordinary
distributed MLlib fit; a few run concurrently from a thread pool. Only the
one-number fold metrics reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.operators.metrics import auc_hard_column
from textsignal.operators.models import MODELS


@dataclass
class TuningResult:
    model: str
    param: str
    fold_scores: list[tuple[float, int, float | None]]  # (value, fold, auc_hard)
    grid: list[tuple[float, float | None, bool, float | None]]  # (value, mean, chosen, test_auc)
    best_model: object


def holdout_auc(model, held: DataFrame) -> float | None:
    """ROC area of hard predictions on held-out rows (None with one class)."""
    row = model.transform(held).agg(auc_hard_column().alias("auc")).first()
    return row["auc"]


def _mean(values):
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def fold_scores(
    model_name: str,
    train: DataFrame,
    grid: list | None = None,
    folds: int = 3,
    fold_col: str = "fold",
    parallelism: int = 4,
) -> list[tuple[float, int, float | None]]:
    """(value, fold, ROC area) for every grid value and fold.

    Each fold is scored by a model fitted on the other folds; the score is None when the fold
    lacks a class, and then nothing is fitted.
    """
    factory, param, _, values = MODELS[model_name]
    classes = train.groupBy(fold_col).agg(F.count_distinct("label").alias("classes")).collect()
    scorable = {row[fold_col] for row in classes if row["classes"] == 2}

    def fit_and_score(value, fold):
        if fold not in scorable:
            return value, fold, None
        model = factory(**{param: value}).fit(train.where(F.col(fold_col) != fold))
        return value, fold, holdout_auc(model, train.where(F.col(fold_col) == fold))

    tasks = [(v, f) for v in grid or values for f in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: fit_and_score(*t), tasks))


def cross_validate(
    model_name: str,
    train: DataFrame,
    test: DataFrame,
    grid: list | None = None,
    folds: int = 3,
    fold_col: str = "fold",
    parallelism: int = 4,
    scores: list[tuple[float, int, float | None]] | None = None,
) -> TuningResult:
    """Tune the model's own parameter by ``folds``-fold cross-validation on ``train``.

    For each grid value and fold, fit on the other folds and score the held-out
    fold by hard-prediction ROC area. The value with the highest mean (ties to the
    smaller value; the default when no fold is defined) is refitted on all of
    ``train`` and scored on ``test``. ``scores`` holds the fold scores if they are known already.
    """
    factory, param, default, values = MODELS[model_name]
    grid = list(grid or values)

    if scores is None:
        scores = fold_scores(model_name, train, grid, folds, fold_col, parallelism)
    means = {v: _mean([s for (gv, _, s) in scores if gv == v]) for v in grid}
    defined = [v for v in grid if means[v] is not None]
    if defined:
        chosen = max(defined, key=lambda v: (means[v], -v))
    else:
        chosen = default if default in grid else grid[0]
    best = factory(**{param: chosen}).fit(train)
    test_auc = holdout_auc(best, test)
    table = [(v, means[v], v == chosen, test_auc if v == chosen else None) for v in grid]
    return TuningResult(model_name, param, scores, table, best)
