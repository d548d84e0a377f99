"""The classifier workflows: a fixed one-vs-rest SVM, and one tuned by cross-validation.

Documents are the corpus rows with non-null text and category (repeats
included); each review id falls in train, validation or test by a seeded
hash.  Every fitted stage sees the training split only.

*Fixed*: word tokens, Spark's English stop words, 5,000-term vocabulary,
TF-IDF, 2,000 chi-square features, unit length, one-vs-rest linear SVM with
``regParam`` 0.01 and ``maxIter`` 100.

*Tuned*: delimited tokens, stop words from the stop-word file, the same
feature chain with 2,000 or 500 features, and a 12-setting grid scored by
5-fold cross-validation inside the training split.  Features are refitted
inside every fold; the grid varies only the classifier, so each fold's
features are fitted once and shared by all settings and both budgets (the
500-feature selection is the head of the same ranking a separate selector
would compute).  The best setting is refitted on the whole training split.

Fitted models and tuning results are saved below the checkpoint folder,
keyed by a fingerprint of the inputs, so the jobs that report on the same
model do not train it again.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.operators import classify as CL
from termsift.operators import joint_svm as JS
from termsift.operators import metrics as M
from termsift.session import checkpoint_root, has_success
from termsift.sources import corpus as C

GRID = [(reg, std, it) for reg in (0.01, 0.1, 1.0) for std in (True, False) for it in (50, 100)]
BUDGETS = (2000, 500)
NUM_FOLDS = 5
SEED = 42


def model_documents(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Classifier documents with their split."""
    return C.with_split(C.filter_non_null(reviews), seed)


# ---------------------------------------------------------------- fixed workflow

FIXED_SPEC = dict(preset="words", stopwords=None, num_features=2000)


def fit_fixed(docs: DataFrame, reg_param: float = 0.01, max_iter: int = 100, classifier=None) -> CL.TextClassifier:
    """Fit the fixed workflow on the training split of ``docs``."""
    train = docs.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return CL.fit_classifier(train, CL.FeatureSpec(**FIXED_SPEC),
                                 classifier or CL.svm(reg_param, max_iter, True))
    finally:
        train.unpersist()


_LOADED: dict[tuple[str, str], PipelineModel] = {}


def load_or_fit(spark: SparkSession, path: str, fit) -> PipelineModel:
    """Load a saved model, or fit one with ``fit()`` and save it there first.

    A model loaded once is kept for the rest of the application, so jobs
    that report on the same model do not read it back each time.
    """
    key = (spark.sparkContext.applicationId, path)
    if key in _LOADED:
        return _LOADED[key]
    done = os.path.join(path, "done")
    if has_success(spark, done):
        model = PipelineModel.load(os.path.join(path, "model"))
    else:
        model = fit().model
        model.write().overwrite().save(os.path.join(path, "model"))
        spark.createDataFrame([(1,)], "ok int").write.mode("overwrite").parquet(done)
    _LOADED[key] = model
    return model


def fixed_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The fixed workflow's model for the corpus in ``tables_dir``, fitted once per input and reused."""
    from termsift.session import artifact_dir, input_fingerprint
    from termsift.sources import tables

    reviews_path = tables.table_path(tables_dir, "reviews")
    docs = model_documents(tables.reviews(spark, tables_dir))
    path = artifact_dir(spark, "fixed_svm", input_fingerprint(spark, reviews_path))
    return load_or_fit(spark, path, lambda: fit_fixed(docs))


def fixed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classifier row scored by the fixed model, written once per input and read back after.

    ``(review_id, split, category, predicted_category)``, repeats included.
    The metric jobs all aggregate these rows, so the documents are scored
    a single time however many reports are made from them.
    """
    from termsift.session import artifact_dir, input_fingerprint
    from termsift.sources import tables

    path = artifact_dir(spark, "fixed_svm_scores", input_fingerprint(spark, tables.table_path(tables_dir, "reviews")))
    if not has_success(spark, path):
        model = fixed_model(spark, tables_dir)
        score(model, model_documents(tables.reviews(spark, tables_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def classifier_params(model: PipelineModel) -> dict:
    """Settings read back from a fitted model's classifier stage."""
    fitted = model.stages[-2]
    inner = fitted.models[0] if hasattr(fitted, "models") else fitted
    params = {"reg_param": float(inner.getRegParam()), "max_iter": int(inner.getMaxIter())}
    if hasattr(inner, "getStandardization"):
        params["standardization"] = bool(inner.getStandardization())
    return params


def score(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``(review_id, split, category, predicted_category)`` for every row of ``docs``."""
    return model.transform(docs).select("review_id", "split", "category", "predicted_category")


def fixed_metrics(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``(split, metric, value)``: weighted F1 on validation and test, then the settings."""
    spark = docs.sparkSession
    held = docs.where(F.col("split").isin("validation", "test"))
    f1 = M.weighted_f1(M.confusion_counts(score(model, held))).select(
        "split", F.lit("f1").alias("metric"), F.col("f1").alias("value"))
    p = classifier_params(model)
    settings = spark.createDataFrame([("settings", "reg_param", p["reg_param"]),
                                      ("settings", "max_iter", float(p["max_iter"]))],
                                     "split string, metric string, value double")
    return f1.unionByName(settings)


def fixed_report_lines(metrics: DataFrame) -> DataFrame:
    """The fixed workflow's text report as ``(line_no, line)``."""
    spark = metrics.sparkSession
    vals = {(r.split, r.metric): r.value for r in metrics.collect()}
    lines = ["FAST SVM TEXT CLASSIFICATION REPORT", "",
             f"Validation F1: {vals.get(('validation', 'f1'), 0.0):.4f}",
             f"Test F1: {vals.get(('test', 'f1'), 0.0):.4f}", "",
             "Best Parameters:",
             f"regParam = {vals[('settings', 'reg_param')]}",
             f"maxIter = {int(vals[('settings', 'max_iter')])}"]
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, line string")


# ---------------------------------------------------------------- tuned workflow

TUNED_PRESET = "delimited"


@dataclass
class TuningResult:
    cv: DataFrame          # (n_features, grid_index, reg_param, standardization, max_iter, fold, f1)
    final: DataFrame       # (n_features, split, metric, value)
    selected: DataFrame    # (term_index, term): the terms of the largest budget, selected on the whole training split


def _joint_scores(train: DataFrame, held: list[DataFrame], fitted: CL.FittedFeatures, k: int,
                  grid) -> tuple[JS.JointModels, list[list[float]]]:
    """Models of all settings on ``train`` with ``k`` features, and their weighted F1 on every table of ``held``."""
    labels = fitted.labels
    # Held-out rows of a category that training never saw count as one more class that nothing predicts.
    position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("category"))
    label = F.when(position > 0, position - 1).otherwise(len(labels)).alias("label")
    matrix = CL.training_matrix(train, fitted, k)
    data = JS.blocks(matrix)
    matrix.unpersist()
    models, scores = JS.fit_joint(data, max(1, len(fitted.selected(k))), len(labels), grid), []
    for rows in held:
        tested = JS.blocks(CL.feature_model(fitted, k).transform(rows).select(label, "features"))
        scores.append([JS.weighted_f1(c) for c in models.confusion(tested, len(labels))])
        tested.unpersist()
    data.unpersist()
    return models, scores


def tune(docs: DataFrame, stopwords: DataFrame, budgets=BUDGETS, grid=GRID, num_folds: int = NUM_FOLDS,
         seed: int = SEED) -> TuningResult:
    """Cross-validate the grid for each budget, refit the winners, score validation and test."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.withColumn("fold", C.fold_of(F.col("review_id"), seed, num_folds)).checkpoint()
    train = docs.where(F.col("split") == "train")
    spec = CL.FeatureSpec(preset=TUNED_PRESET, stopwords=stopwords, num_features=max(budgets))
    # A solver waits for each pass over the data; fits side by side fill those gaps.
    with ThreadPoolExecutor(num_folds + 1) as feature_pool, ThreadPoolExecutor(num_folds * len(budgets)) as pool:
        parts = [train.where(F.col("fold") != fold) for fold in range(num_folds)]
        *by_fold, fitted = feature_pool.map(lambda rows: CL.fit_features(rows, spec, budgets), [*parts, train])
        searches = {(k, fold): pool.submit(_joint_scores, parts[fold], [train.where(F.col("fold") == fold)], by_fold[fold], k, grid)
                    for k in budgets for fold in range(num_folds)}
        cv = [(k, gi, fold, float(f1)) for (k, fold), search in searches.items() for gi, f1 in enumerate(search.result()[1][0])]

        def refit(k: int) -> list[tuple]:
            means = [sum(f1 for budget, at, _, f1 in cv if (budget, at) == (k, gi)) / num_folds for gi in range(len(grid))]
            best = max(range(len(grid)), key=lambda gi: (means[gi], -gi))
            held = ("validation", "test")
            models, scores = _joint_scores(train, [docs.where(F.col("split") == s) for s in held], fitted, k, [grid[best]])
            reg, standardized, iterations = models.settings[0]
            return [(k, "cv", "f1", means[best]), *((k, s, "f1", f1[0]) for s, f1 in zip(held, scores)),
                    (k, "best", "reg_param", float(reg)), (k, "best", "max_iter", float(iterations)),
                    (k, "best", "standardization", float(standardized))]

        final = [row for rows in pool.map(refit, budgets) for row in rows]
    settings = spark.createDataFrame([(i, *setting) for i, setting in enumerate(grid)],
                                     "grid_index int, reg_param double, standardization boolean, max_iter int")
    return TuningResult(
        spark.createDataFrame(cv, "n_features int, grid_index int, fold int, f1 double").join(settings, "grid_index"),
        spark.createDataFrame(final, "n_features int, split string, metric string, value double"),
        selected_terms_of(fitted, max(budgets)))


def selected_terms_of(fitted: CL.FittedFeatures, k: int) -> DataFrame:
    """``(term_index, term)`` of the k selected features, in vocabulary order."""
    spark = fitted.vocab.sparkSession
    chosen = spark.createDataFrame([(i,) for i in fitted.selected(k)], "term_index int")
    return fitted.vocab.join(chosen, "term_index", "left_semi").select("term_index", "term")


def load_or_tune(spark: SparkSession, path: str, tune_fn) -> TuningResult:
    """Reuse saved tuning results for the same inputs, or run the search and save them."""
    done = os.path.join(path, "done")
    parts = {name: os.path.join(path, name) for name in ("cv", "final", "selected")}
    if not has_success(spark, done):
        result = tune_fn()
        result.cv.write.mode("overwrite").parquet(parts["cv"])
        result.final.write.mode("overwrite").parquet(parts["final"])
        result.selected.write.mode("overwrite").parquet(parts["selected"])
        spark.createDataFrame([(json.dumps({"grid": GRID}),)], "meta string") \
            .write.mode("overwrite").parquet(done)
    return TuningResult(*(spark.read.parquet(parts[n]) for n in ("cv", "final", "selected")))


def cv_table(result: TuningResult, k: int = 2000) -> DataFrame:
    """``(reg_param, standardization, max_iter, mean_f1)`` for each grid setting."""
    return (result.cv.where(F.col("n_features") == k)
            .groupBy("grid_index", "reg_param", "standardization", "max_iter").agg(F.avg("f1").alias("mean_f1"))
            .select("reg_param", "standardization", "max_iter", "mean_f1"))


def best_setting(result: TuningResult, k: int = 2000) -> DataFrame:
    """The winning setting (read back from the refitted model) and its cross-validated F1."""
    f = result.final.where((F.col("n_features") == k) & F.col("split").isin("best", "cv"))

    def metric(name):
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    return f.agg(metric("reg_param").alias("reg_param"),
                 (metric("standardization") == 1.0).alias("standardization"),
                 metric("max_iter").cast("int").alias("max_iter"),
                 metric("f1").alias("cv_f1"))


def budget_comparison(result: TuningResult) -> DataFrame:
    """``(n_features, split, f1)`` for cv, validation and test of each budget."""
    return result.final.where(F.col("metric") == "f1").select("n_features", "split", F.col("value").alias("f1"))


def tuned_report_lines(result: TuningResult, main: int = 2000, other: int = 500) -> DataFrame:
    """The tuned workflow's plain-text report, 14 lines (``main`` and ``other`` are the budgets)."""
    spark = result.final.sparkSession
    v = {(r.n_features, r.split, r.metric): r.value for r in result.final.collect()}
    lines = ["SVM TEXT CLASSIFICATION RESULTS", "",
             f"=== {main} FEATURES ===",
             f"Validation F1: {v.get((main, 'validation', 'f1'), 0.0):.4f}",
             f"Test F1: {v.get((main, 'test', 'f1'), 0.0):.4f}", "",
             f"=== {other} FEATURES ===",
             f"Test F1: {v.get((other, 'test', 'f1'), 0.0):.4f}", "",
             f"=== BEST MODEL PARAMETERS ({main} features) ===",
             f"regParam: {v[(main, 'best', 'reg_param')]}",
             f"maxIter: {int(v[(main, 'best', 'max_iter')])}",
             f"standardization: {'True' if v[(main, 'best', 'standardization')] == 1.0 else 'False'}",
             f"Cross\u2011val F1: {v[(main, 'cv', 'f1')]:.4f}"]
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, line string")


# ---------------------------------------------------------------- model inspection

def _tuned_training(docs: DataFrame, stopwords: DataFrame, k: int = 2000):
    train = docs.where(F.col("split") == "train")
    spec = CL.FeatureSpec(preset=TUNED_PRESET, stopwords=stopwords, num_features=k)
    fitted = CL.fit_features(train, spec, (k,))
    return train, fitted, CL.training_matrix(train, fitted, k)


def _weights_frame(spark: SparkSession, fitted: CL.FittedFeatures, k: int, rows: list[tuple]) -> DataFrame:
    """Attach terms to ``(category, slot, weight, intercept)`` rows of fitted binary models."""
    slots = spark.createDataFrame([(s, ti) for s, ti in enumerate(fitted.selected(k))], "slot int, term_index int")
    weights = spark.createDataFrame(rows, "category string, slot int, weight double, intercept double")
    return (weights.join(slots, "slot").join(fitted.vocab.select("term_index", "term"), "term_index")
            .select("category", "term_index", "term", "weight", "intercept"))


def binary_svm_weights(docs: DataFrame, stopwords: DataFrame, k: int = 2000, reg_param: float = 0.01,
                       max_iter: int = 100) -> DataFrame:
    """A binary linear SVM of the most frequent training category against the rest.

    Returns its weight per selected term and its intercept.
    """
    spark = docs.sparkSession
    _, fitted, matrix = _tuned_training(docs, stopwords, k)
    try:
        binary = matrix.withColumn("label", (F.col("label") == 0.0).cast("double"))
        model = CL.svm(reg_param, max_iter, True).fit(binary)
    finally:
        matrix.unpersist()
    coef = model.coefficients.toArray().tolist()
    rows = [(fitted.labels[0], slot, float(w), float(model.intercept)) for slot, w in enumerate(coef)]
    return _weights_frame(spark, fitted, k, rows)


def one_vs_rest_summary(docs: DataFrame, stopwords: DataFrame, k: int = 2000, reg_param: float = 0.01,
                        max_iter: int = 100) -> DataFrame:
    """One binary SVM per training category: intercept, non-zero weights and strongest term."""
    spark = docs.sparkSession
    _, fitted, matrix = _tuned_training(docs, stopwords, k)
    try:
        ovr = CL.fit_one_vs_rest(matrix, CL.svm(reg_param, max_iter, True), len(fitted.labels))
    finally:
        matrix.unpersist()
    rows = []
    for label, (category, binary) in enumerate(zip(fitted.labels, ovr.models)):
        for slot, w in enumerate(binary.coefficients.toArray().tolist()):
            rows.append((category, slot, float(w), float(binary.intercept)))
    weights = _weights_frame(spark, fitted, k, rows)
    labels = spark.createDataFrame([(c, float(i)) for i, c in enumerate(fitted.labels)], "category string, label double")
    by_weight = Window.partitionBy("category").orderBy(F.desc("weight"), F.asc("term"))
    strongest = (weights.withColumn("_r", F.row_number().over(by_weight)).where(F.col("_r") == 1)
        .select("category", F.col("term").alias("strongest_term"), F.col("weight").alias("strongest_weight")))
    summary = weights.groupBy("category").agg(
        F.first("intercept").alias("intercept"),
        F.count(F.when(F.col("weight") != 0.0, F.lit(1))).alias("n_nonzero_weights"))
    return labels.join(summary, "category").join(strongest, "category").select(
        "category", "label", "intercept", "n_nonzero_weights", "strongest_term", "strongest_weight")
