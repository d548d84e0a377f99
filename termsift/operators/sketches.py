"""Approximate summaries per category, with stated error bounds.

* Distinct terms: HyperLogLog++ (``approx_count_distinct``) over the
  postings.  A relative standard deviation of 1% puts a 5% error at five
  standard deviations; small cardinalities are counted exactly by the
  sketch's sparse mode.
* Length quantiles: ``percentile_approx`` (a Greenwald-Khanna summary)
  with accuracy 1,000, i.e. a rank error of at most 0.1%, returning values
  that occur in the data.
* Widespread terms: a frequent-items summary per category (``approx_top_k``), merged from partial ones.  It overcounts a
  term by at most 3.5 / (items tracked) of all terms it has seen, so the number of items follows from the wanted error
  and from the mean number of terms per document, not from the size of the corpus or its vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.operators import terms as T

QUANTILES = (0.5, 0.9, 0.99)
MAX_ITEMS = 1_000_000  # the most that approx_top_k tracks


def approx_distinct_terms(docs: DataFrame, stopwords: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(category, approx_distinct_terms)``; categories whose documents have no terms show 0."""
    postings = T.term_postings(docs, stopwords)
    est = postings.groupBy("category").agg(F.approx_count_distinct("term", rsd).alias("_est"))
    return (docs.select("category").distinct().join(est, "category", "left")
            .select("category", F.coalesce("_est", F.lit(0)).cast("double").alias("approx_distinct_terms")))


def widespread_terms(docs: DataFrame, stopwords: DataFrame, must: float = 0.01, may: float = 0.005) -> DataFrame:
    """``(category, term, est_docs)`` for terms in at least a share of their category's documents.

    Every term in ``must`` of the documents or more is reported, and none in fewer than ``may``.  Estimates exceed the true
    count by at most ``must - may`` of the documents.  If documents are so long (over 1,400 distinct terms on average
    by default) that Spark's largest summary can't promise that, pairs are counted exactly.
    """
    postings = T.term_postings(docs, stopwords)
    classes = T.class_counts(docs).select("category", "n_k")
    seen = postings.groupBy("category").agg(F.count("*").alias("seen"))
    terms_per_doc = seen.join(classes, "category").agg(F.max(F.col("seen") / F.col("n_k"))).first()[0] or 1.0
    items = math.ceil(3.5 * max(1.0, terms_per_doc) / (must - may))
    if items > MAX_ITEMS:
        found = T.pair_counts(postings).select("category", "term", F.col("a").alias("est_docs"))
    else:
        top = F.expr(f"approx_top_k(term, {math.ceil(max(1.0, terms_per_doc) / may)}, {items})")
        found = postings.groupBy("category").agg(top.alias("_top")).select("category", F.inline("_top").alias("term", "est_docs"))
    return (found.join(classes, "category").where(F.col("est_docs") >= F.lit(must) * F.col("n_k"))
            .select("category", "term", F.col("est_docs").cast("long").alias("est_docs")))


def length_quantiles(docs: DataFrame, quantiles=QUANTILES, accuracy: int = 1000) -> DataFrame:
    """``(category, q, length)``: approximate quantiles of text length in code points."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = docs.groupBy("category").agg(
        F.percentile_approx(F.length("review_text").cast("long"), qs, accuracy).alias("_v"))
    return est.select("category", F.posexplode("_v").alias("_i", "length")).select(
        "category", F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("length").cast("long"))
