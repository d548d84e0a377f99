"""Expected-result SQL (DuckDB dialect) for the corpus queries, over tables named
``reviews`` and ``stopword_lines``.  Tests compare the Spark jobs with these."""

TERM_DOCS = """SELECT review_id, category, review_text FROM reviews
WHERE review_text IS NOT NULL AND review_text <> '' AND category IS NOT NULL AND category <> ''"""

MODEL_DOCS = """SELECT review_id, category, review_text FROM reviews
WHERE review_text IS NOT NULL AND category IS NOT NULL"""

FILTER_NON_EMPTY_SQL = TERM_DOCS

FILTER_NON_NULL_SQL = MODEL_DOCS

DOCUMENT_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({TERM_DOCS})"

CATEGORY_COUNTS_SQL = f"SELECT category, count(*)::BIGINT AS n_k FROM ({TERM_DOCS}) GROUP BY category"

SORTED_CATEGORIES_SQL = f"""SELECT (row_number() OVER (ORDER BY category))::INTEGER AS position, category
FROM (SELECT DISTINCT category FROM ({TERM_DOCS}))"""

_BLANK = r"^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$"

CORPUS_PROFILE_SQL = f"""SELECT
  count(*)::BIGINT AS n_rows,
  count(DISTINCT review_id)::BIGINT AS n_distinct_ids,
  count(*) FILTER (WHERE review_text IS NULL)::BIGINT AS n_null_text,
  count(*) FILTER (WHERE review_text = '')::BIGINT AS n_empty_text,
  count(*) FILTER (WHERE regexp_matches(review_text, '{_BLANK}'))::BIGINT AS n_blank_text,
  count(*) FILTER (WHERE category IS NULL)::BIGINT AS n_null_category,
  count(*) FILTER (WHERE category = '')::BIGINT AS n_empty_category,
  count(*) FILTER (WHERE review_text IS NOT NULL AND review_text <> '' AND category IS NOT NULL
                   AND category <> '')::BIGINT AS n_terms_docs,
  count(*) FILTER (WHERE review_text IS NOT NULL AND category IS NOT NULL)::BIGINT AS n_model_docs,
  count(DISTINCT category) FILTER (WHERE review_text IS NOT NULL AND category IS NOT NULL)::BIGINT
    AS n_categories
FROM reviews"""

CORPUS_PREVIEW_SQL = """SELECT (row_number() OVER (ORDER BY review_id))::INTEGER AS position,
  review_id, category, substring(review_text, 1, 80) AS text_preview
FROM (SELECT review_id, category, review_text FROM reviews ORDER BY review_id LIMIT 5)"""


def _unit_hash(salt: str) -> str:
    return f"(('0x' || substr(md5('42{salt}:' || review_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"


SPLIT_CORPUS_SQL = f"""SELECT review_id,
  CASE WHEN {_unit_hash('')} < 0.7 THEN 'train' WHEN {_unit_hash('')} < 0.85 THEN 'validation' ELSE 'test' END
    AS split
FROM (SELECT DISTINCT review_id FROM ({MODEL_DOCS}))"""

SPLIT_COUNTS_SQL = f"""SELECT s.split, coalesce(c.n, 0)::BIGINT AS n
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN (SELECT CASE WHEN {_unit_hash('')} < 0.7 THEN 'train' WHEN {_unit_hash('')} < 0.85 THEN 'validation'
                       ELSE 'test' END AS split, count(*) AS n
           FROM ({MODEL_DOCS}) GROUP BY 1) c ON s.split = c.split"""

ASSIGN_FOLDS_SQL = f"""SELECT review_id, floor({_unit_hash('/fold')} * 5)::INTEGER AS fold
FROM ({SPLIT_CORPUS_SQL}) WHERE split = 'train'"""

_TRIM = r"^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$"

STOPWORD_TABLE_SQL = f"""SELECT DISTINCT word FROM (
  SELECT lower(regexp_replace(line, '{_TRIM}', '', 'g')) AS word FROM stopword_lines) WHERE word <> ''"""

PROJECT_CORPUS_SQL = "SELECT review_id, category, review_text FROM reviews"
