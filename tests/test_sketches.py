"""Approximate summaries stay within their stated bounds of the exact values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from termsift import jobs
from termsift.operators.sketches import widespread_terms


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_terms_within_five_percent(spark, tables_dir):
    exact = {r.category: r.n for r in jobs.term_postings(spark, tables_dir)
             .groupBy("category").agg(F.count_distinct("term").alias("n")).collect()}
    got = {r.category: r.approx_distinct_terms for r in jobs.approx_distinct_terms_per_category(spark, tables_dir).collect()}
    cats = {r.category for r in jobs.category_counts(spark, tables_dir).collect()}
    assert set(got) == cats
    for c in cats:
        want = exact.get(c, 0)
        assert (got[c] == 0) if want == 0 else abs(got[c] - want) <= 0.05 * want, c


def test_widespread_terms_band(spark, tables_dir):
    a = {(r.category, r.term): r.a for r in jobs.term_category_counts(spark, tables_dir).collect()}
    n_k = {r.category: r.n_k for r in jobs.category_counts(spark, tables_dir).collect()}
    got = {(r.category, r.term): r.est_docs for r in jobs.approx_top_terms_per_category(spark, tables_dir).collect()}
    for (c, t), cnt in a.items():
        if cnt >= 0.01 * n_k[c]:
            assert (c, t) in got
    for (c, t), est in got.items():
        assert a[(c, t)] >= 0.005 * n_k[c]
        assert a[(c, t)] <= est <= a[(c, t)] + 0.005 * n_k[c]


def test_length_quantiles_rank_error(spark, tables_dir):
    lengths = {}
    for r in jobs.filter_non_empty(spark, tables_dir).select("category", F.length("review_text").alias("n")).collect():
        lengths.setdefault(r.category, []).append(r.n)
    rows = jobs.approx_review_length_quantiles(spark, tables_dir).collect()
    assert {(r.category, r.q) for r in rows} == {(c, q) for c in lengths for q in (0.5, 0.9, 0.99)}
    for r in rows:
        xs = lengths[r.category]
        n = len(xs)
        assert r.length in xs
        assert sum(x <= r.length for x in xs) >= (r.q - 0.01) * n - 1e-9
        assert sum(x < r.length for x in xs) <= (r.q + 0.01) * n + 1e-9


def test_a_full_summary_still_keeps_its_bounds(spark):
    # Made-up reviews for the test: thousands of rare words, far more than the summary tracks, and a few common ones.
    rows = [(i, "Toys", " ".join([f"rare{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}"]
                                 + [w for w, step in (("kite", 2), ("doll", 4), ("yoyo", 12)) if i % step == 0])) for i in range(6000)]
    docs = spark.createDataFrame(rows, "review_id long, category string, review_text string").repartition(9)
    got = {r.term: r.est_docs for r in widespread_terms(docs, spark.createDataFrame([("the",)], "word string"), 0.2, 0.1).collect()}
    assert set(got) == {"kite", "doll"}
    assert 3000 <= got["kite"] <= 3600 and 1500 <= got["doll"] <= 2100
