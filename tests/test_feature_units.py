"""Hand-built inputs for labels, the selector's chi-square, selection, scaling and F1."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from termsift.operators import features as FE
from termsift.operators import tokens as TK


def test_label_index_orders_by_frequency_then_code_point(spark):
    docs = spark.createDataFrame([(c,) for c in "c b b c a d d d".split()], "category string")
    got = {r.category: r.label for r in FE.label_index(docs).collect()}
    assert got == {"d": 0.0, "b": 1.0, "c": 2.0, "a": 3.0}


def test_selector_chi_square_treats_each_value_as_a_class(spark):
    pairs = [(0, 2), (0, 1), (0, 0), (1, 1), (1, 0), (1, 0)]
    data = spark.createDataFrame([(Vectors.dense([float(v)]), float(lab)) for lab, v in pairs], ["tfidf", "label"])
    vocab = spark.createDataFrame([(0, "t")], "term_index int, term string")
    row = FE.feature_chi_square(data, vocab).first()
    assert row.dof == 2
    assert row.statistic == pytest.approx(1.333333, abs=1e-6)
    assert row.p_value == pytest.approx(0.513417, abs=1e-6)


def test_selection_ranks_by_p_value_then_index_not_statistic(spark):
    rows = []
    for i in range(2000):
        feats = [float(i % 3 == 0), float((i % 2) * (i % 10 != 1)), float(i % 2), float(1 + i % 2)]
        rows.append((Vectors.dense(feats), float(i % 2)))
    data = spark.createDataFrame(rows, ["tfidf", "label"])
    vocab = spark.createDataFrame([(j, f"f{j}") for j in range(4)], "term_index int, term string")
    tests = FE.feature_chi_square(data, vocab)
    p = {r.term_index: r.p_value for r in tests.collect()}
    assert p[1] == p[2] == p[3] == 0.0
    chosen = FE.select_features(tests, 1).collect()
    assert [(r.term_index, r.slot) for r in chosen] == [(1, 0)]


def test_selection_equals_mllib_chi_sq_selector(spark):
    from pyspark.ml.feature import ChiSqSelector

    rows = []
    for i in range(600):
        feats = [float((i * 7 + j * 13) % (j + 2) == 0) * (1 + (i + j) % 3) for j in range(30)]
        rows.append((Vectors.dense(feats), float(i % 4)))
    data = spark.createDataFrame(rows, ["tfidf", "label"])
    vocab = spark.createDataFrame([(j, f"f{j}") for j in range(30)], "term_index int, term string")
    ours = sorted(r.term_index for r in FE.select_features(FE.feature_chi_square(data, vocab), 10).collect())
    theirs = ChiSqSelector(numTopFeatures=10, featuresCol="tfidf", labelCol="label").fit(data).selectedFeatures
    assert ours == sorted(theirs)


def test_l2_normalize_scales_to_unit_length_and_keeps_zero_documents(spark):
    values = spark.createDataFrame([(1, 0, 3.0), (1, 1, 4.0), (2, 0, 0.0), (2, 1, 0.0)],
                                   "review_id long, term_index int, value double")
    got = {(r.review_id, r.term_index): r.value for r in FE.l2_normalize_rows(values).collect()}
    assert got == {(1, 0): 0.6, (1, 1): 0.8, (2, 0): 0.0, (2, 1): 0.0}


def test_idf_of_a_term_in_every_document_is_zero(spark):
    docs = spark.createDataFrame([("x",)] * 4, "review_text string")
    vocab = spark.createDataFrame([(0, "a", 4, 4), (1, "b", 1, 1), (2, "c", 0, 0)],
                                  "term_index int, term string, tf long, df long")
    got = {r.term: r.idf for r in FE.idf_weights(vocab, docs).collect()}
    assert got["a"] == 0.0
    assert got["b"] == pytest.approx(math.log(5 / 2))
    assert got["c"] == pytest.approx(math.log(5))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reviews_are_filtered_and_counted_without_regrouping_their_words(spark):
    # Made-up reviews: a repeated row, stop words only, no text, a word outside the vocabulary.
    docs = spark.createDataFrame([(1, "red Hose, red the"), (1, "red Hose, red the"), (2, "the and"), (3, None), (4, "hose xyz")],
                                 "review_id long, review_text string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    kept = TK.remove_stopwords(docs, stop)
    assert {r.review_id: r.tokens for r in kept.collect()} == {1: ["red", "hose", "red"], 2: [], 3: [], 4: ["hose", "xyz"]}
    vocab = spark.createDataFrame([(1, "hose"), (0, "red")], "term_index int, term string")
    counts = FE.term_count_rows(docs, vocab, "delimited")
    assert counts.dtypes == [("review_id", "bigint"), ("term_index", "int"), ("count", "bigint")]
    assert {tuple(r) for r in counts.collect()} == {(1, 0, 2), (1, 1, 1), (4, 1, 1)}
    assert FE.term_count_rows(docs, vocab.limit(0), "delimited").count() == 0
    for rows in (kept, counts):  # the only grouping is that of repeated reviews
        assert _plan(rows).count("Aggregate") == 1


def test_only_repeated_reviews_are_shuffled_with_their_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c"), (2, "c"), (None, "d"), (None, "d"), (3, None)], "review_id long, review_text string")
    expected = {(1, "a b"), (2, "c"), (None, "d"), (3, None)}
    for most in (0, 10):
        rows = [tuple(r) for r in TK.distinct_reviews(docs, most_repeated=most).collect()]
        assert len(rows) == 4 and set(rows) == expected
    assert "LeftAnti" in TK.distinct_reviews(docs)._jdf.queryExecution().optimizedPlan().toString()


def test_vocabulary_counts_occurrences_and_rows(spark):
    docs = spark.createDataFrame([("b A a",), ("a the",), (None,), ("",), ("The b",)], "review_text string")
    found = FE.vocabulary(docs, "words", stopword_list=["THE"], min_df=1)
    assert [tuple(r) for r in found.orderBy("term_index").collect()] == [(0, "a", 3, 2), (1, "b", 2, 2)]
