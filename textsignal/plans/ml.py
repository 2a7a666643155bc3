"""Classifier queries on the daily topic documents of the index threads.

Documents come from ``forum_posts`` (see ``plans.forum``); each is keyed
(date_stock, move) and labelled 1 when the move is positive. A seeded hash of the
day splits them about 70/30 into training and test sides and numbers three folds
on the training side. Features are term counts over a vocabulary fitted on
training documents only.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsignal.functions.hashing import fold_of, split_side
from textsignal.functions.text import headline_text
from textsignal.operators import features as ft
from textsignal.operators import headlines as hl
from textsignal.operators import lexicon as lx
from textsignal.operators import metrics
from textsignal.operators import models as md
from textsignal.operators import similarity as sim
from textsignal.operators import threads as th
from textsignal.operators.term_bayes import bayes_fold_scores, fit_term_bayes
from textsignal.operators.tuning import cross_validate, fold_scores
from textsignal.session import run_dir, written
from textsignal.sources.tables import read_table

DOC_KEY = ["date_stock", "move"]


def _split(docs: DataFrame) -> DataFrame:
    """Add the side (train or test) and, on the training side, the fold."""
    day = F.col("date_stock")
    return docs.withColumn("side", split_side(day)).withColumn(
        "fold", F.when(F.col("side") == "train", fold_of(day))
    )


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Daily topic documents, without their texts: key, label, side and fold."""
    rows = th.topic_rows(read_table(spark, folder, "forum_posts"))
    docs = rows.select(*DOC_KEY).distinct()
    return _split(docs.select(*DOC_KEY, th.direction_label(F.col("move")).alias("label")))


def _train(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("side") == "train")


def _test(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("side") == "test")


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's side by the seeded hash of its day (about 70/30)."""
    return documents(spark, folder).select(*DOC_KEY, "side")


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each training document's cross-validation fold (hash of the day modulo 3)."""
    return _train(documents(spark, folder)).select(*DOC_KEY, "fold")


def _term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per document and term, counted from comment rows and written once."""
    rows = th.unique_topic_rows(read_table(spark, folder, "forum_posts"))
    return written(ft.document_terms(rows, DOC_KEY), "term_counts")


def _train_vocabulary(counts: DataFrame) -> DataFrame:
    return ft.vocabulary(counts.where(split_side(F.col("date_stock")) == "train"))


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, occurrences of each vocabulary term (terms in at least 2 training documents)."""
    counts = _term_counts(spark, folder)
    vocab = _train_vocabulary(counts).select("term")
    return counts.join(vocab, "term").select(*DOC_KEY, "term", "n")


def _bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = th.unique_topic_rows(read_table(spark, folder, "forum_posts"))
    return ft.row_bigrams(rows, DOC_KEY, "ts", "_c0")


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, occurrences of each word bigram after stop-word removal."""
    return _bigram_counts(spark, folder).select(*DOC_KEY, F.col("term").alias("ngram"), "n")


def _features(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The feature chain, the vectors of all documents, and their counts of vocabulary terms."""
    counts = _term_counts(spark, folder)
    vocab = _train_vocabulary(counts)
    terms = ft.vocabulary_terms(vocab)
    vectors = ft.document_vectors(documents(spark, folder), counts, terms, DOC_KEY)
    known = counts.join(vocab.select("term"), "term").select(*DOC_KEY, "term", "n")
    return ft.feature_chain(terms), written(vectors, "document_vectors"), known


def featurized_documents(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    """The feature chain fitted on training documents, and the vectors of all documents.

    Vectors are built from term counts, so no day is held as one text. They are written once:
    every fit reads them several times.
    """
    return _features(spark, folder)[:2]


def _fold_scores(
    name: str, train: DataFrame, counts: DataFrame | None
) -> list[tuple[float, int, float | None]]:
    """Cross-validation scores of a model; with term counts, those of naive Bayes need no fits."""
    if name == "naive_bayes" and counts is not None:
        return bayes_fold_scores(train, counts, DOC_KEY, md.MODELS[name][3])
    return fold_scores(name, train)


def feature_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Feature chain fitted on training documents and saved, with the terms of all documents."""
    chain, featurized = featurized_documents(spark, folder)
    chain.write().save(f"{run_dir(spark, 'feature_chain')}/chain")
    return featurized.select(*DOC_KEY, "label", "side", "terms", "tokens")


def _fit_and_score(spark: SparkSession, folder: str, estimator) -> DataFrame:
    _, featurized = featurized_documents(spark, folder)
    model = estimator.fit(_train(featurized))
    return md.score(model, _test(featurized), DOC_KEY)


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1): test predictions and class-1 probability."""
    return _fit_and_score(spark, folder, md.naive_bayes())


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net logistic regression: test predictions and class-1 probability."""
    return _fit_and_score(spark, folder, md.logistic_regression())


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-tree random forest: test predictions and class-1 probability."""
    return _fit_and_score(spark, folder, md.random_forest())


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-3 decision tree: test predictions and class-1 probability."""
    return _fit_and_score(spark, folder, md.decision_tree())


def linear_svc(spark: SparkSession, folder: str) -> DataFrame:
    """Linear support-vector classifier: test predictions and margins."""
    return _fit_and_score(spark, folder, md.linear_svc())


def ngram_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on bigram counts: test predictions and class-1 probability."""
    counts = written(_bigram_counts(spark, folder), "bigram_counts").withColumn("topic", F.lit("index"))
    docs = documents(spark, folder).withColumn("topic", F.lit("index"))
    key = ["topic", *DOC_KEY]
    model = fit_term_bayes(_train(docs), counts, key, ["topic"])
    return model.predict(_test(docs), counts, key).select(
        *DOC_KEY, "label", "prediction", "probability"
    )


def auc_hard(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of naive Bayes hard test predictions."""
    return metrics.auc_hard(naive_bayes(spark, folder))


def auc_scores(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of naive Bayes class-1 probabilities, with accuracy."""
    return metrics.auc_scores(naive_bayes(spark, folder))


# ---------------------------------------------------------------- tuning

_CV_COLUMNS = {
    "naive_bayes": ("smoothing", T.DoubleType()),
    "logistic_regression": ("reg_param", T.DoubleType()),
    "random_forest": ("num_trees", T.IntegerType()),
    "decision_tree": ("max_depth", T.IntegerType()),
    "linear_svc": ("reg_param", T.DoubleType()),
}


@contextmanager
def _cached(featurized: DataFrame) -> Iterator[DataFrame]:
    """The vectors kept in memory while many small models are fitted on them."""
    cached = featurized.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _grid_frame(spark: SparkSession, model_name: str, result) -> DataFrame:
    name, dtype = _CV_COLUMNS[model_name]
    schema = T.StructType(
        [
            T.StructField(name, dtype),
            T.StructField("mean_auc", T.DoubleType()),
            T.StructField("chosen", T.BooleanType()),
            T.StructField("test_auc", T.DoubleType()),
        ]
    )
    cast = float if isinstance(dtype, T.DoubleType) else int
    rows = [(cast(v), m, c, t) for (v, m, c, t) in result.grid]
    return spark.createDataFrame(rows, schema)


def _cv_query(model_name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        _, vectors, counts = _features(spark, folder)
        with _cached(vectors) as featurized:
            train = _train(featurized)
            scores = _fold_scores(model_name, train, counts)
            result = cross_validate(model_name, train, _test(featurized), scores=scores)
        return _grid_frame(spark, model_name, result)

    run.__name__ = f"cv_{model_name}"
    run.__doc__ = f"Cross-validated grid of {model_name.replace('_', ' ')}: mean fold ROC area, choice, test ROC area."
    return run


cv_naive_bayes = _cv_query("naive_bayes")
cv_logistic_regression = _cv_query("logistic_regression")
cv_random_forest = _cv_query("random_forest")
cv_decision_tree = _cv_query("decision_tree")
cv_linear_svc = _cv_query("linear_svc")


def classifier_cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every cross-validation score: one row per model, grid value and fold.

    ``n`` is the number of held-out documents; ``auc`` is NULL when they lack a class.
    """
    _, vectors, counts = _features(spark, folder)
    with _cached(vectors) as featurized:
        train = _train(featurized)
        held_out = {row["fold"]: row["n"] for row in train.groupBy("fold").agg(F.count("*").alias("n")).collect()}
        with ThreadPoolExecutor(max_workers=len(md.MODELS)) as pool:
            found = dict(zip(md.MODELS, pool.map(lambda name: _fold_scores(name, train, counts), md.MODELS)))
    rows = [
        (name, float(value), fold, held_out.get(fold, 0), auc)
        for name, scores in found.items()
        for value, fold, auc in scores
    ]
    return spark.createDataFrame(rows, "model string, value double, fold int, n bigint, auc double")


def run_classifier_suite(
    spark: SparkSession,
    chain: PipelineModel,
    featurized: DataFrame,
    out: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Tune and refit the five models, score the test side, save everything.

    Writes the feature chain and each chosen model below ``out`` and returns
    (one summary row per model, every cross-validation score per model, value and fold).
    """
    chain.write().save(f"{out}/feature_chain")

    def tune(name: str, train: DataFrame, test: DataFrame):
        result = cross_validate(name, train, test, scores=_fold_scores(name, train, counts))
        result.best_model.write().save(f"{out}/models/{name}")
        row = result.best_model.transform(test).agg(
            F.count(F.lit(1)).alias("n"),
            metrics.auc_hard_column().alias("auc_hard"),
            F.try_divide(
                F.count_if(F.col("label") == F.col("prediction")).cast("double"),
                F.count(F.lit(1)).cast("double"),
            ).alias("accuracy"),
        ).first()
        scores = [(name, result.param, float(v), f, s) for (v, f, s) in result.fold_scores]
        return (name, row["n"], row["auc_hard"], row["accuracy"]), scores

    # The five searches are independent: side by side they keep the executors busy
    # while each small fit waits on its own jobs. The features are cached first.
    with _cached(featurized) as cached, ThreadPoolExecutor(max_workers=len(md.MODELS)) as pool:
        results = list(pool.map(lambda name: tune(name, _train(cached), _test(cached)), md.MODELS))
    summaries = [summary for summary, _ in results]
    scores = [score for _, model_scores in results for score in model_scores]
    summary = spark.createDataFrame(
        summaries, "model string, n_test bigint, auc_hard double, accuracy double"
    )
    cv_scores = spark.createDataFrame(
        scores, "model string, param string, value double, fold int, auc_hard double"
    )
    summary.write.parquet(f"{out}/summary")
    cv_scores.write.parquet(f"{out}/cv_scores")
    return spark.read.parquet(f"{out}/summary"), spark.read.parquet(f"{out}/cv_scores")


def post_classifier_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole classifier job on the topic documents; returns one summary row per model."""
    chain, featurized, counts = _features(spark, folder)
    summary, _ = run_classifier_suite(
        spark, chain, featurized, run_dir(spark, "post_classifier_suite"), counts
    )
    return summary


# ---------------------------------------------------------------- headline comparison


def headline_documents(headlines: DataFrame) -> DataFrame:
    """Valid headline documents with their joined text (top1 twice), label and side."""
    rows = hl.valid_rows(headlines).select(
        *hl.DOC_KEY, "label", hl.side_of(F.col("day")).alias("side"), headline_text().alias("text")
    )
    # A document has one row per distinct headline row of its key: a handful at most.
    return rows.groupBy(*hl.DOC_KEY, "label", "side").agg(
        F.concat_ws(" ", F.collect_list("text")).alias("text")
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Word-score, nearest-day and naive Bayes classifiers on the same headline test days."""
    headlines = read_table(spark, folder, "headline_days")
    tokens = hl.tokens(headlines)
    lexicon = lx.fit_lexicon(hl.train_tokens(tokens))
    word_score = lx.predict(
        lx.document_scores(lx.token_scores(hl.test_tokens(tokens), lexicon), hl.DOC_KEY)
    ).select("label", "prediction")
    vocab = sim.vocabulary_index(sim.class_vocabulary(hl.train_tokens(tokens)))
    sets = sim.word_sets(hl.tokens(headlines, once=True), vocab)
    nearest_day = sim.predictions(sim.nearest(sets)).select("label", "prediction")
    docs = headline_documents(headlines)
    train = docs.where(F.col("side") == "train")
    chain = ft.fit_feature_chain(train, hl.DOC_KEY, text="text")
    model = md.naive_bayes().fit(chain.transform(train))
    nb = model.transform(chain.transform(docs.where(F.col("side") == "test")))
    naive = nb.select("label", F.col("prediction").cast("int").alias("prediction"))
    frames = [("word_score", word_score), ("nearest_day", nearest_day), ("naive_bayes", naive)]
    rows = None
    for method, preds in frames:
        correct = F.count_if(F.col("label") == F.col("prediction"))
        summary = preds.agg(
            F.count(F.lit(1)).alias("n"),
            correct.alias("correct"),
            F.try_divide(correct.cast("double"), F.count(F.lit(1)).cast("double")).alias("accuracy"),
            metrics.auc_hard_column().alias("auc_hard"),
        ).select(F.lit(method).alias("method"), "n", "correct", "accuracy", "auc_hard")
        rows = summary if rows is None else rows.unionByName(summary)
    return rows
