"""Classifier features: labels, vocabulary, counts, TF-IDF, chi-square selection, scaling.

Statistics are computed relationally, so they are deterministic whatever the
partitioning: the label index orders categories by frequency then code
point, and the vocabulary orders terms by total occurrences then code point
after keeping those in at least ``min_df`` documents.  MLlib then applies
them as fixed transformers (``CountVectorizerModel.from_vocabulary``,
``ElementwiseProduct`` for IDF, ``VectorSlicer``, ``Normalizer``) and tests
features with its distributed ``ChiSquareTest``.

A document is a row of the fitting set: repeated rows count again in
document frequencies, term counts and the document total ``m``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.text import keep_token, raw_tokens, tokenize
from termsift.operators.tokens import distinct_reviews

VOCAB_SIZE = 5000
MIN_DF = 5


def label_index(docs: DataFrame, class_col: str = "category") -> DataFrame:
    """``(category, n, label)``: 0 for the most frequent category, ties in code-point order."""
    counts = docs.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(class_col))
    return counts.select(class_col, "n", (F.row_number().over(w) - 1).cast("double").alias("label"))


def token_counts(docs: DataFrame, preset: str, text_col: str = "review_text") -> DataFrame:
    """``(term, tf, df)``: each token's occurrences and the rows that contain it.

    Every row lists its distinct tokens and then all of them, so one aggregation counts both.  Too short tokens leave
    after it, when each is a single row.
    """
    words = docs.select(raw_tokens(text_col, preset).alias("words")).select("words", F.array_distinct("words").alias("once"))
    listed = words.select(F.size("once").alias("n_once"), F.posexplode(F.concat("once", "words")).alias("at", "term"))
    counts = listed.groupBy("term").agg(F.count_if(F.col("at") >= F.col("n_once")).alias("tf"),
                                        F.count_if(F.col("at") < F.col("n_once")).alias("df"))
    return counts.where(keep_token("term", preset))


def vocabulary(docs: DataFrame, preset: str, stopwords: DataFrame | None = None,
               stopword_list: list[str] | None = None, vocab_size: int = VOCAB_SIZE,
               min_df: int = MIN_DF) -> DataFrame:
    """``(term_index, term, tf, df)``: the ``vocab_size`` most frequent terms with ``df >= min_df``.

    Stop words leave through an anti-join, or through a fixed list compared without regard to case.
    ``orderBy().limit()`` is a distributed top-n, so only ``vocab_size`` rows
    per partition meet in the final task.
    """
    counts = token_counts(docs, preset).where(F.col("df") >= min_df)
    if stopwords is not None:
        counts = counts.join(stopwords.select(F.col("word").alias("term")), "term", "left_anti")
    if stopword_list is not None:
        counts = counts.where(~F.lower(F.col("term")).isin(sorted({w.lower() for w in stopword_list})))
    kept = counts.orderBy(F.desc("tf"), F.asc("term")).limit(vocab_size)
    w = Window.orderBy(F.desc("tf"), F.asc("term"))
    return kept.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "tf", "df")


def idf_weights(vocab: DataFrame, docs: DataFrame) -> DataFrame:
    """``(term_index, term, idf)`` with idf = ln((m + 1) / (df + 1)) over the m fitting documents."""
    m = docs.agg(F.count(F.lit(1))).scalar()
    return vocab.select("term_index", "term", F.log((m + 1) / (F.col("df") + 1)).alias("idf"))


def term_count_rows(docs: DataFrame, vocab: DataFrame, preset: str, id_col: str = "review_id") -> DataFrame:
    """``(review_id, term_index, count)`` for each distinct review and vocabulary term it uses.

    Each review is counted by itself, against the vocabulary (at most ``vocab_size`` terms) that every task holds.  So
    memory doesn't grow with the number of reviews.  The vocabulary excludes stop words, so they drop out too.
    """
    from pyspark.ml.feature import CountVectorizerModel

    terms = {r.term: r.term_index for r in vocab.select("term", "term_index").collect()}
    one_per_id = distinct_reviews(docs.select(F.col(id_col).alias("review_id"), "review_text")).withColumnRenamed("review_id", id_col)
    if not terms:
        return one_per_id.where(F.lit(False)).select(id_col, F.lit(0).alias("term_index"), F.lit(0).cast("long").alias("count"))
    counter = CountVectorizerModel.from_vocabulary(sorted(terms, key=terms.get), inputCol="tokens", outputCol="counts")
    counted = counter.transform(one_per_id.select(id_col, tokenize("review_text", preset).alias("tokens")))
    found = F.unwrap_udt("counts")
    return (counted.select(id_col, F.inline(F.arrays_zip(found["indices"], found["values"])).alias("term_index", "count"))
            .select(id_col, "term_index", F.col("count").cast("long").alias("count")))


def tfidf_rows(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``(review_id, term_index, value)`` = count x idf, no length normalisation."""
    return (counts.join(F.broadcast(idf.select("term_index", "idf")), "term_index")
            .select("review_id", "term_index", (F.col("count") * F.col("idf")).alias("value")))


def feature_chi_square(tfidf_vectors: DataFrame, vocab: DataFrame, features_col: str = "tfidf",
                       label_col: str = "label") -> DataFrame:
    """``(term_index, term, statistic, dof, p_value)`` from MLlib's chi-square independence test.

    Every distinct feature value, zero included, is a category of its own,
    which is what the selector ranks on.
    """
    from pyspark.ml.stat import ChiSquareTest

    tested = ChiSquareTest.test(tfidf_vectors.select(features_col, label_col), features_col, label_col, flatten=True)
    return (tested.select(F.col("featureIndex").cast("int").alias("term_index"),
                          F.col("statistic"), F.col("degreesOfFreedom").cast("int").alias("dof"),
                          F.col("pValue").alias("p_value"))
            .join(vocab.select("term_index", "term"), "term_index")
            .select("term_index", "term", "statistic", "dof", "p_value"))


def select_features(tests: DataFrame, k: int) -> DataFrame:
    """``(term_index, term, p_value, slot)``: the k smallest p-values, ties by term index.

    ``slot`` is the feature's position in the sliced vector (term-index order).
    """
    ranked = tests.orderBy("p_value", "term_index").limit(k)
    return ranked.select("term_index", "term", "p_value",
                         (F.row_number().over(Window.orderBy("term_index")) - 1).cast("int").alias("slot"))


def l2_normalize_rows(values: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Scale each review's values to unit Euclidean length; all-zero reviews stay as they are."""
    norm = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy(id_col)))
    return values.select(id_col, "term_index",
                         F.when(norm > 0, F.col("value") / norm).otherwise(F.col("value")).alias("value"))
