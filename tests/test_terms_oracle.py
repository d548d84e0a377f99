"""The term workflow and corpus jobs agree with the expected-result SQL on the sample tables."""

import os

import pytest

from termsift import jobs
from termsift.operators import terms_sql as TS
from termsift.sources import corpus_sql as CS

from helpers import assert_same_rows

CASES = [
    ("filter_non_empty", CS.FILTER_NON_EMPTY_SQL),
    ("filter_non_null", CS.FILTER_NON_NULL_SQL),
    ("document_count", CS.DOCUMENT_COUNT_SQL),
    ("category_counts", CS.CATEGORY_COUNTS_SQL),
    ("sorted_categories", CS.SORTED_CATEGORIES_SQL),
    ("corpus_profile", CS.CORPUS_PROFILE_SQL),
    ("corpus_preview", CS.CORPUS_PREVIEW_SQL),
    ("split_corpus", CS.SPLIT_CORPUS_SQL),
    ("split_counts", CS.SPLIT_COUNTS_SQL),
    ("assign_folds", CS.ASSIGN_FOLDS_SQL),
    ("stopword_table", CS.STOPWORD_TABLE_SQL),
    ("tokenize_terms", TS.TOKENIZE_TERMS_SQL),
    ("tokenize_delimited", TS.TOKENIZE_DELIMITED_SQL),
    ("tokenize_words", TS.TOKENIZE_WORDS_SQL),
    ("remove_stopwords", TS.REMOVE_STOPWORDS_SQL),
    ("document_terms", TS.DOCUMENT_TERMS_SQL),
    ("term_postings", TS.TERM_POSTINGS_SQL),
    ("term_category_counts", TS.TERM_CATEGORY_COUNTS_SQL),
    ("term_document_frequency", TS.TERM_DOCUMENT_FREQUENCY_SQL),
    ("contingency_table", TS.CONTINGENCY_TABLE_SQL),
    ("chi_square_scores", TS.CHI_SQUARE_SCORES_SQL),
    ("top_terms_per_category", TS.TOP_TERMS_PER_CATEGORY_SQL),
    ("discriminative_terms", TS.DISCRIMINATIVE_TERMS_SQL),
    ("merged_dictionary", TS.MERGED_DICTIONARY_SQL),
    ("attach_term_totals", TS.ATTACH_TERM_TOTALS_SQL),
    ("attach_category_totals", TS.ATTACH_CATEGORY_TOTALS_SQL),
    ("drop_short_tokens", TS.DROP_SHORT_TOKENS_SQL),
    ("lowercase_text", TS.LOWERCASE_TEXT_SQL),
    ("project_corpus", CS.PROJECT_CORPUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, scale, name, sql):
    tables_dir = os.path.join(data_dir, scale)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)
