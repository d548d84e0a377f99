"""Text classifiers: fitting the feature chain and one-vs-rest linear models with MLlib.

``fit_features`` learns, on a training set only, everything the features
need (vocabulary, IDF weights, chi-square selection) and returns a
``PipelineModel`` of fixed MLlib transformers:

    SQLTransformer (tokenize)  ->  CountVectorizerModel
    ->  ElementwiseProduct (IDF)  ->  VectorSlicer (selection)  ->  Normalizer

``fit_classifier`` adds a one-vs-rest linear SVM (or any MLlib classifier)
and an ``IndexToString`` stage, so a fitted model maps raw review text
straight to a category name and can be saved, loaded and used in a stream.

Only bounded model state reaches the driver: the vocabulary (at most
``vocab_size`` terms), the selected indices (at most ``k``) and the label list
(one per category).  Stop words are absent from the vocabulary, so the vectors
need no stage that removes them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression, OneVsRest, OneVsRestModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, IndexToString, Normalizer,
                                SQLTransformer, StopWordsRemover, VectorSlicer)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from termsift.functions.text import preset as get_preset
from termsift.operators import features as FE
from termsift.operators import joint_svm as JS
from termsift.session import checkpoint_root


@dataclass
class FeatureSpec:
    """How raw text becomes features."""

    preset: str = "delimited"
    stopwords: DataFrame | None = None      # a (word) table; None means Spark's English list
    vocab_size: int = FE.VOCAB_SIZE
    min_df: int = FE.MIN_DF
    num_features: int = 2000
    text_col: str = "review_text"


@dataclass
class FittedFeatures:
    model: PipelineModel
    vocab: DataFrame            # (term_index, term, tf, df)
    idf: DataFrame              # (term_index, term, idf)
    tests: DataFrame            # (term_index, term, statistic, dof, p_value)
    ranking: list[int]          # term indices by p-value then index, as many as the largest budget
    labels: list[str]           # category of each label index
    extras: dict = field(default_factory=dict)

    def selected(self, k: int) -> list[int]:
        return sorted(self.ranking[:k])


def _tokenize_sql(spec: FeatureSpec) -> str:
    p = get_preset(spec.preset)
    return (f"SELECT *, coalesce(filter(split(lower({spec.text_col}), r'{p.pattern}'), "
            f"t -> length(t) >= {p.min_length}), array()) AS tokens FROM __THIS__")


def with_labels(docs: DataFrame, labels: DataFrame, class_col: str = "category") -> DataFrame:
    """Attach the numeric label; rows of categories the index lacks are dropped."""
    return docs.join(labels.select(class_col, "label"), class_col)


def fit_features(train: DataFrame, spec: FeatureSpec, budgets=(2000,), class_col: str = "category") -> FittedFeatures:
    """Learn the feature chain on ``train`` (rows with text and category) only."""
    checkpoint_root(train.sparkSession)
    default_list = StopWordsRemover.loadDefaultStopWords("english") if spec.stopwords is None else None
    vocab = FE.vocabulary(train, spec.preset, spec.stopwords, default_list, spec.vocab_size, spec.min_df)
    vocab = vocab.checkpoint()
    idf = FE.idf_weights(vocab, train).orderBy("term_index")
    idf_rows = idf.collect()
    if len(idf_rows) > spec.vocab_size:
        raise ValueError("vocabulary larger than its bound")
    terms = [r.term for r in idf_rows]
    weights = [r.idf for r in idf_rows]
    label_table = FE.label_index(train, class_col)
    labels = [r[0] for r in label_table.orderBy("label").select(class_col).collect()]

    base = [SQLTransformer(statement=_tokenize_sql(spec)),
            CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts"),
            ElementwiseProduct(scalingVec=Vectors.dense(weights or [0.0]), inputCol="counts", outputCol="tfidf")]
    base_model = PipelineModel(base)
    k_max = max(budgets)
    if terms:
        labelled = with_labels(train, label_table, class_col)
        tfidf = base_model.transform(labelled).select("tfidf", "label")
        tests = FE.feature_chi_square(tfidf, vocab).checkpoint()
        ranking = [r.term_index for r in tests.orderBy("p_value", "term_index").limit(k_max).collect()]
    else:
        tests = vocab.sparkSession.createDataFrame(
            [], "term_index int, term string, statistic double, dof int, p_value double")
        ranking = []
    fitted = FittedFeatures(base_model, vocab, idf, tests, ranking, labels)
    fitted.extras["base_stages"] = base
    return fitted


INTERMEDIATE_COLUMNS = ("tokens", "counts", "tfidf", "selected")


def feature_model(fitted: FittedFeatures, k: int) -> PipelineModel:
    """The full feature chain for a budget of k selected features.

    The last stage drops the intermediate columns, so what follows (the
    one-vs-rest stage caches its input) holds only the caller's columns and
    the final ``features`` vector.
    """
    indices = fitted.selected(k) or [0]
    drop = ", ".join(INTERMEDIATE_COLUMNS)
    return PipelineModel(list(fitted.extras["base_stages"]) + [
        VectorSlicer(inputCol="tfidf", outputCol="selected", indices=indices),
        Normalizer(p=2.0, inputCol="selected", outputCol="features"),
        SQLTransformer(statement=f"SELECT * EXCEPT ({drop}) FROM __THIS__")])


def svm(reg_param: float = 0.01, max_iter: int = 100, standardization: bool = True) -> LinearSVC:
    """Binary hinge-loss, L2-regularised linear classifier (intercept on, threshold 0)."""
    return LinearSVC(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                     standardization=standardization, fitIntercept=True)


def logistic_regression(reg_param: float = 0.01, max_iter: int = 100) -> LogisticRegression:
    """Multinomial logistic regression over the same features."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                              family="multinomial")


def training_matrix(train: DataFrame, fitted: FittedFeatures, k: int, class_col: str = "category") -> DataFrame:
    """``(label, features)`` of the training rows, checkpointed for the iterative solvers.

    Every solver iteration is a Spark job over this matrix.  It is
    checkpointed, so those jobs carry a short lineage (not the tokenizer and
    feature stages) and a lost executor's share is re-read rather than
    re-derived from text.  The rebalance lets adaptive execution size its
    partitions by bytes, so iterations do not pay for idle tasks.
    """
    checkpoint_root(train.sparkSession)
    labels = train.sparkSession.createDataFrame(
        [(c, float(i)) for i, c in enumerate(fitted.labels)], f"{class_col} string, label double")
    labelled = with_labels(train, labels, class_col)
    staged = feature_model(fitted, k).transform(labelled).select("label", "features")
    return staged.hint("rebalance").checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def fit_one_vs_rest(matrix: DataFrame, classifier: LinearSVC, num_classes: int) -> OneVsRestModel:
    """One binary model per category, all fitted in the same passes over the data.

    The models are those that ``classifier`` would give one by one.
    """
    setting = classifier.getRegParam(), classifier.getStandardization(), classifier.getMaxIter()
    data = JS.blocks(matrix)
    joint = JS.fit_joint(data, matrix.first()["features"].size, num_classes, [setting], classifier.getTol())
    data.unpersist()
    return OneVsRest(classifier=classifier, labelCol="label", featuresCol="features")._copyValues(
        OneVsRestModel([_binary_model(classifier, w[:-1], w[-1]) for w in joint.weights[0]]))


def _binary_model(classifier: LinearSVC, weights: np.ndarray, intercept: float) -> LinearSVCModel:
    sc = SparkContext.getOrCreate()
    fitted = LinearSVCModel._new_java_obj("org.apache.spark.ml.classification.LinearSVCModel", classifier.uid,
                                          _py2java(sc, Vectors.dense(weights)), float(intercept))
    return classifier._copyValues(LinearSVCModel(fitted))


@dataclass
class TextClassifier:
    """A fitted text-to-category model."""

    model: PipelineModel
    features: FittedFeatures
    k: int

    @property
    def labels(self) -> list[str]:
        return self.features.labels

    def predict(self, docs: DataFrame, out_col: str = "predicted_category") -> DataFrame:
        """Add ``out_col``; every row gets one of the training categories."""
        scored = self.model.transform(docs)
        drop = [c for c in ("features", "rawPrediction", "prediction", "probability")
                if c in scored.columns and c not in docs.columns]
        return scored.drop(*drop)


def fit_classifier(train: DataFrame, spec: FeatureSpec, classifier=None, fitted: FittedFeatures | None = None,
                   class_col: str = "category") -> TextClassifier:
    """Fit features (unless given) and a classifier on ``train``; returns the full model."""
    classifier = classifier or svm()
    fitted = fitted or fit_features(train, spec, (spec.num_features,), class_col)
    matrix = training_matrix(train, fitted, spec.num_features, class_col)
    try:
        if isinstance(classifier, LinearSVC):
            trained = fit_one_vs_rest(matrix, classifier, len(fitted.labels))
        else:
            trained = classifier.fit(matrix)
    finally:
        matrix.unpersist()
    stages = list(feature_model(fitted, spec.num_features).stages) + [
        trained, IndexToString(inputCol="prediction", outputCol="predicted_category", labels=fitted.labels)]
    return TextClassifier(PipelineModel(stages), fitted, spec.num_features)

