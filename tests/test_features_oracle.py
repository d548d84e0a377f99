"""Classifier features fitted on all documents agree with the expected-result SQL."""

import os

import pytest

from termsift import jobs
from termsift.operators import features_sql as FS

from helpers import assert_same_rows

CASES = [
    ("label_index", FS.LABEL_INDEX_SQL),
    ("vocabulary", FS.VOCABULARY_SQL),
    ("idf_weights", FS.IDF_WEIGHTS_SQL),
    ("term_count_vectors", FS.TERM_COUNT_VECTORS_SQL),
    ("tfidf_vectors", FS.TFIDF_VECTORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feature_job_matches_expected_sql(spark, data_dir, scale, name, sql):
    tables_dir = os.path.join(data_dir, scale)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)
