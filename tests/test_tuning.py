"""The tuning loop end to end on a small made-up corpus with a small grid."""

import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Row
from pyspark.sql import functions as F

from termsift.operators import classify as CL
from termsift.operators import joint_svm as JS
from termsift.plans import classifier_workflows as W
from termsift.sources import corpus as C


@pytest.fixture(scope="module")
def small_corpus(spark):
    # Made-up reviews for the test: three categories, each with its own favoured words.
    rng = random.Random(7)
    words = {"Garden": ["hose", "nozzle", "soil", "rake"], "Music": ["bass", "guitar", "amp", "drum"],
             "Toys": ["doll", "puzzle", "lego", "kite"]}
    common = ["great", "good", "nice", "price", "quality", "fast"]
    rows = []
    for i in range(240):
        cat = ["Garden", "Music", "Toys"][i % 3]
        text = " ".join(rng.choice(words[cat] if rng.random() < 0.5 else common) for _ in range(12))
        rows.append((1_000 + i, cat, text))
    docs = spark.createDataFrame(rows, "review_id long, category string, review_text string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    return C.with_split(docs), stop


def test_tune_picks_the_best_mean_and_reports_every_split(spark, small_corpus):
    docs, stop = small_corpus
    grid = [(0.01, True, 5), (1.0, False, 5)]
    result = W.tune(docs, stop, budgets=(12, 6), grid=grid, num_folds=2)
    cv = result.cv.collect()
    assert {(r.n_features, r.fold) for r in cv} == {(k, f) for k in (12, 6) for f in (0, 1)}
    assert all(0.0 <= r.f1 <= 1.0 for r in cv)
    final = {(r.n_features, r.split, r.metric): r.value for r in result.final.collect()}
    for k in (12, 6):
        means = {}
        for r in cv:
            if r.n_features == k:
                means.setdefault(r.grid_index, []).append(r.f1)
        best = min(means, key=lambda gi: (-sum(means[gi]) / len(means[gi]), gi))
        reg, std, it = grid[best]
        assert final[(k, "best", "reg_param")] == reg
        assert final[(k, "best", "max_iter")] == it
        assert final[(k, "best", "standardization")] == (1.0 if std else 0.0)
        assert final[(k, "cv", "f1")] == pytest.approx(sum(means[best]) / len(means[best]))
        for split in ("validation", "test"):
            assert 0.0 <= final[(k, split, "f1")] <= 1.0
    assert result.selected.count() <= 12
    lines = [r.line for r in W.tuned_report_lines(result, 12, 6).orderBy("line_no").collect()]
    assert len(lines) == 14 and lines[0] == "SVM TEXT CLASSIFICATION RESULTS"
    assert lines[-1].startswith("Cross‑val F1: ")
    assert lines[10] in ("regParam: 0.01", "regParam: 1.0")


def test_folds_cover_training_split_only(spark, small_corpus):
    docs, _ = small_corpus
    folds = C.assign_folds(docs.drop("split"))
    train = docs.where(F.col("split") == "train").select("review_id").distinct()
    assert folds.select("review_id").subtract(train).count() == 0
    assert folds.count() == train.count()
    assert {r.fold for r in folds.collect()} <= set(range(5))


def test_joint_models_match_single_fits(spark, small_corpus):
    docs, stop = small_corpus
    fitted = CL.fit_features(docs, CL.FeatureSpec(preset="delimited", stopwords=stop, num_features=8), (8,))
    matrix = CL.training_matrix(docs, fitted, 8)
    settings = [(0.01, True, 40), (0.1, False, 40)]
    joint = JS.fit_joint(JS.blocks(matrix), 8, 3, settings)
    rows = matrix.collect()
    x, y = np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows])
    deviation = x.std(0, ddof=1)

    def objective(w, b, category, reg, std):
        loss = np.maximum(0, 1 - np.where(y == category, 1, -1) * (x @ w + b)).mean()
        return loss + reg / 2 * ((w * deviation if std else w) ** 2).sum()

    for s, (reg, std, it) in enumerate(settings):
        for category in (0, 2):
            binary = matrix.withColumn("label", (F.col("label") == category).cast("double"))
            single = CL.svm(reg, it, std).fit(binary)
            mine = objective(joint.weights[s, category, :-1], joint.weights[s, category, -1], category, reg, std)
            theirs = objective(single.coefficients.toArray(), single.intercept, category, reg, std)
            assert mine <= theirs * 1.02 + 1e-3


def test_one_vs_rest_gives_the_weights_of_single_fits_in_shared_passes(spark, small_corpus):
    docs, stop = small_corpus
    fitted = CL.fit_features(docs, CL.FeatureSpec(preset="delimited", stopwords=stop, num_features=8), (8,))
    matrix = CL.training_matrix(docs, fitted, 8)
    group = "one-vs-rest"
    spark.sparkContext.setJobGroup(group, "")
    together = CL.fit_one_vs_rest(matrix, CL.svm(0.01, 12), 3)
    passes = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("single fits", "")
    for category, model in enumerate(together.models):
        single = CL.svm(0.01, 12).fit(matrix.withColumn("label", (F.col("label") == category).cast("double")))
        assert model.coefficients.toArray() == pytest.approx(single.coefficients.toArray(), rel=1e-6, abs=1e-9)
        assert model.intercept == pytest.approx(single.intercept, rel=1e-6, abs=1e-9)
    assert passes < len(spark.sparkContext.statusTracker().getJobIdsForGroup("single fits"))


def test_long_line_searches_take_few_passes_and_the_same_steps(spark, monkeypatch):
    # Made up for the test: with so few rows, kinks of the hinge loss make many searches long.
    rows = [Row(label=float(k % 2), features=Vectors.dense(k % 5 - 2.0, k % 3 - 1.0)) for k in range(12)]
    data = spark.sparkContext.parallelize([JS._packed(rows)], 1)

    def fit(group: str):
        spark.sparkContext.setJobGroup(group, "")
        weights = JS.fit_joint(data, 2, 2, [(0.01, True, 20)]).weights
        return weights, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    weights, passes = fit("several tries a pass")
    monkeypatch.setattr(JS, "AHEAD", 0, raising=False)
    one_by_one, tries = fit("one try a pass")
    assert np.array_equal(weights, one_by_one)
    assert 2 * passes < tries


def test_weighted_f1_of_a_known_table():
    # Three true categories, of which nothing predicts the last.
    assert JS.weighted_f1(np.array([[3, 1], [0, 4], [2, 0]])) == pytest.approx((4 * 6 / 9 + 4 * 8 / 9) / 10)


def test_solver_passes_take_no_more_tasks_than_run_at_once(spark):
    rows = VectorAssembler(inputCols=["id"], outputCol="features").transform(spark.range(40_000)).withColumn("label", F.lit(0.0))
    data = JS.blocks(rows)
    assert data.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert data.map(lambda block: len(block[0])).sum() == 40_000
    data.unpersist()


def test_sums_over_long_and_short_runs_equal_the_dense_products():
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(300, 90)) * (rng.random((300, 90)) < 0.3)
    dense[:, 5], dense[7] = 0, 1  # an absent column, and a row longer than a piece
    rows = [Row(label=float(i % 3), features=Vectors.sparse(90, [(j, v) for j, v in enumerate(r) if v])) for i, r in enumerate(dense)]
    block = JS._packed(rows)
    full = np.column_stack([dense, np.ones(300)])
    weights, shares, out = rng.normal(size=(91, 4)), rng.normal(size=(300, 4)), np.zeros((91, 4))
    JS._add_by_column(block, shares, out)
    assert np.allclose(JS._margins(block, weights), full @ weights)
    assert np.allclose(out, full.T @ shares)
    assert len(block[3][0]) <= JS.PIECE  # few operations, however often a column occurs
