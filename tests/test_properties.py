"""Laws the jobs must keep on the sample tables, and agreement with stock MLlib."""

import os

import pytest
from pyspark.sql import functions as F

from termsift import jobs
from termsift.operators import features as FE
from termsift.operators import terms as T
from termsift.sources import corpus as C
from termsift.sources import tables
from termsift.sources.stopwords import stopword_table


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ranking_ignores_partitioning_and_row_order(spark, tables_dir):
    docs = C.filter_non_empty(tables.reviews(spark, tables_dir))
    stop = stopword_table(tables.stopword_lines(spark, tables_dir))
    a = T.discriminative_terms(docs, stop).collect()
    b = T.discriminative_terms(docs.repartition(13).orderBy(F.rand(7)), stop.repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_contingency_cells_sum_to_n(spark, tables_dir):
    cells = jobs.contingency_table(spark, tables_dir)
    assert cells.where((F.col("a") + F.col("b") + F.col("c") + F.col("d") != F.col("n"))
                       | (F.least("a", "b", "c", "d") < 0)).count() == 0


def test_splits_are_disjoint_complete_and_stable(spark, tables_dir):
    splits = jobs.split_corpus(spark, tables_dir)
    ids = jobs.filter_non_null(spark, tables_dir).select("review_id").distinct()
    assert splits.count() == ids.count() == splits.select("review_id").distinct().count()
    again = C.split_corpus(C.filter_non_null(tables.reviews(spark, tables_dir)).repartition(5))
    assert sorted(splits.collect()) == sorted(again.collect())
    n = ids.count()
    for name, p in [("train", 0.7), ("validation", 0.15), ("test", 0.15)]:
        share = splits.where(F.col("split") == name).count() / n
        assert abs(share - p) <= 4 * (p * (1 - p) / n) ** 0.5


def test_normalised_vectors_have_unit_length(spark, tables_dir):
    norms = jobs.l2_normalize(spark, tables_dir).groupBy("review_id").agg(F.sum(F.col("value") ** 2).alias("s"))
    assert norms.where((F.abs(F.col("s") - 1.0) > 1e-9) & (F.col("s") != 0.0)).count() == 0


def test_exported_terms_never_come_only_from_held_out_rows(spark, tables_dir):
    exported = jobs.selected_terms_export(spark, tables_dir)
    docs = jobs.filter_non_null(spark, tables_dir).withColumn("split", C.split_of(F.col("review_id")))
    train = docs.where(F.col("split") == "train")
    vocab = FE.vocabulary(train, "delimited", stopword_table(tables.stopword_lines(spark, tables_dir)))
    assert exported.join(vocab, ["term_index", "term"], "left_anti").count() == 0
    assert exported.count() == min(2000, vocab.count())


def test_vocabulary_equals_count_vectorizer_when_counts_do_not_tie(spark, tables_dir):
    from pyspark.ml.feature import CountVectorizer, StopWordsRemover

    from termsift.functions.text import tokenize

    docs = jobs.filter_non_null(spark, tables_dir)
    stop = stopword_table(tables.stopword_lines(spark, tables_dir))
    ours = FE.vocabulary(docs, "delimited", stop, vocab_size=300).orderBy("term_index").collect()
    tf = [r.tf for r in ours]
    untied = [r.term for i, r in enumerate(ours) if tf.count(r.tf) == 1 and i < 250]
    words = [r.word for r in stop.collect()]
    toks = StopWordsRemover(inputCol="t", outputCol="f", stopWords=words, caseSensitive=True).transform(
        docs.select(tokenize("review_text", "delimited").alias("t")))
    theirs = CountVectorizer(inputCol="f", outputCol="v", vocabSize=300, minDF=5).fit(toks).vocabulary
    position = {t: i for i, t in enumerate(theirs)}
    assert all(position.get(t) == next(r.term_index for r in ours if r.term == t) for t in untied)


def test_fixed_classifier_quality_floor(spark, tables_dir):
    metrics = {(r.split, r.metric): r.value for r in jobs.fixed_classifier(spark, tables_dir).collect()}
    assert metrics[("validation", "f1")] >= 0.75
    assert metrics[("test", "f1")] >= 0.75
    assert (metrics[("settings", "reg_param")], metrics[("settings", "max_iter")]) == (0.01, 100.0)
    predicted = jobs.predict_categories(spark, tables_dir)
    train_cats = jobs.filter_non_null(spark, tables_dir).withColumn("split", C.split_of(F.col("review_id"))) \
        .where(F.col("split") == "train").select(F.col("category").alias("predicted_category")).distinct()
    assert predicted.where(F.col("predicted_category").isNull()).count() == 0
    assert predicted.join(train_cats, "predicted_category", "left_anti").count() == 0
