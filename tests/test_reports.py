"""Reports built from the ranked terms, and the feed quarantine summary."""

import os

import pytest
from pyspark.sql import functions as F

from termsift import jobs


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rating_report_lists_every_rating_then_the_dictionary(spark, tables_dir):
    lines = [r.line for r in jobs.rating_term_report(spark, tables_dir).orderBy("line_no").collect()]
    top = jobs.rating_discriminative_terms(spark, tables_dir).collect()
    ratings = sorted({str(r.rating) for r in top})
    assert [line.split(" ")[0] for line in lines[:-1]] == ratings
    assert lines[-1].split(" ") == sorted({r.term for r in top})
    first = [r for r in sorted(top, key=lambda r: r.rank) if str(r.rating) == ratings[0]]
    assert lines[0].split(" ")[1:] == [f"{r.term}:{r.chi2:.6f}" for r in first]


def test_term_report_matches_ranked_terms(spark, tables_dir):
    lines = [r.line for r in jobs.term_report(spark, tables_dir).orderBy("line_no").collect()]
    cats = sorted(r.category for r in jobs.category_counts(spark, tables_dir).collect())
    top = jobs.discriminative_terms(spark, tables_dir).collect()
    assert [line.split(" ")[0] for line in lines[:-1]] == cats
    for line in lines[:-1]:
        cat, *cells = line.split(" ")
        ranked = sorted((r for r in top if r.category == cat), key=lambda r: r.rank)
        assert cells == [f"{r.term}:{r.chi2:.6f}" for r in ranked]
    assert all(line == line.strip() for line in lines)


def test_quarantine_summary_counts_every_bad_line(spark, tables_dir):
    statuses = jobs.validate_review_feed(spark, tables_dir)
    bad = statuses.where(F.col("status") != "ok").count()
    summary = jobs.feed_quarantine_summary(spark, tables_dir)
    assert summary.agg(F.sum("n_lines")).first()[0] == bad
    assert summary.where(F.col("status") == "ok").count() == 0
