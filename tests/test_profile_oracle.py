"""Profiles and the rating and product term rankings agree with the expected-result SQL."""

import os

import pytest

from termsift import jobs
from termsift.operators import profile_sql as PS
from termsift.operators import terms_sql as TS

from helpers import assert_same_rows

CASES = [
    ("review_token_stats", PS.REVIEW_TOKEN_STATS_SQL),
    ("stopword_coverage", PS.STOPWORD_COVERAGE_SQL),
    ("category_term_frequency", PS.CATEGORY_TERM_FREQUENCY_SQL),
    ("tfidf_top_terms_per_review", PS.TFIDF_TOP_TERMS_PER_REVIEW_SQL),
    ("tokenizer_vocabulary_sizes", PS.TOKENIZER_VOCABULARY_SIZES_SQL),
    ("rating_discriminative_terms", TS.RATING_DISCRIMINATIVE_TERMS_SQL),
    ("product_discriminative_terms", TS.PRODUCT_DISCRIMINATIVE_TERMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_job_matches_expected_sql(spark, data_dir, scale, name, sql):
    tables_dir = os.path.join(data_dir, scale)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)
