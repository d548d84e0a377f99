"""Expected-result SQL (DuckDB dialect) for the tokenizers and the term workflow,
over tables named ``reviews`` and ``stopword_lines``.  Tests compare the
Spark jobs with these."""

from termsift.sources.corpus_sql import STOPWORD_TABLE_SQL, TERM_DOCS

TERMS_PATTERN = r"[\p{Z}\p{Nd}\x09-\x0D\x1C-\x1F\x85!-/:;=?@\[-\]_`{}~€§]+"
DELIMITED_PATTERN = r"[\x09-\x0D\x200-9!-/:;=?@\[-\]_`{}~€§]+"
WORDS_PATTERN = r"[^a-z0-9_]+"

# Full Unicode lower-casing as Spark and Python do it: DuckDB's lower() maps
# capital dotted I to a plain i and never produces a final sigma, so those two
# context rules are applied first.
LOWER_TEXT = ("lower(regexp_replace(replace(review_text, 'İ', 'i' || chr(775)), "
              "'(\\p{L})Σ([^\\p{L}]|$)', '\\1ς\\2', 'g'))")


def _tokens(pattern: str, min_len: int) -> str:
    return (f"coalesce(list_filter(regexp_split_to_array({LOWER_TEXT}, '{pattern}'), "
            f"lambda x: length(x) >= {min_len}), []::VARCHAR[])")


def _tokenize_sql(pattern: str, min_len: int) -> str:
    return (f"SELECT review_id, {_tokens(pattern, min_len)} AS tokens "
            f"FROM (SELECT review_id, any_value(review_text) AS review_text FROM reviews GROUP BY review_id)")


TOKENIZE_TERMS_SQL = _tokenize_sql(TERMS_PATTERN, 2)
TOKENIZE_DELIMITED_SQL = _tokenize_sql(DELIMITED_PATTERN, 1)
TOKENIZE_WORDS_SQL = _tokenize_sql(WORDS_PATTERN, 1)

REMOVE_STOPWORDS_SQL = f"""WITH stop AS ({STOPWORD_TABLE_SQL}), sw AS (SELECT list(word) AS words FROM stop)
SELECT review_id, list_filter(tokens, lambda x: NOT list_contains(words, x)) AS tokens
FROM ({TOKENIZE_TERMS_SQL}), sw"""

DOCUMENT_TERMS_SQL = f"""SELECT review_id, list_sort(list_distinct(tokens)) AS terms FROM ({REMOVE_STOPWORDS_SQL})"""

def _postings_sql(docs: str, class_col: str, k: int) -> str:
    """CTEs of the presence chi-square workflow for documents ``docs`` classed by ``class_col``."""
    return f"""WITH d AS (SELECT row_number() OVER () AS rid, * FROM ({docs})),
stop AS ({STOPWORD_TABLE_SQL}),
p AS (SELECT DISTINCT rid, review_id, {class_col}, term
      FROM (SELECT rid, review_id, {class_col},
                   unnest(regexp_split_to_array({LOWER_TEXT}, '{TERMS_PATTERN}')) AS term FROM d)
      WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop)),
nk AS (SELECT {class_col}, count(*) AS n_k FROM d GROUP BY {class_col}),
a AS (SELECT {class_col}, term, count(*) AS a FROM p GROUP BY {class_col}, term),
nt AS (SELECT term, sum(a) AS n_t FROM a GROUP BY term),
cells AS (SELECT a.{class_col}, a.term, a.a, nt.n_t, nk.n_k, (SELECT count(*) FROM d) AS n
          FROM a JOIN nt USING (term) JOIN nk USING ({class_col})),
scores AS (SELECT {class_col}, term,
  CASE WHEN n_t = n OR n_k = n THEN 0.0 ELSE
    n::DOUBLE * (((a::HUGEINT * n - n_t::HUGEINT * n_k)::DOUBLE) * ((a::HUGEINT * n - n_t::HUGEINT * n_k)::DOUBLE))
    / ((n_t::DOUBLE * (n::DOUBLE - n_t::DOUBLE)) * (n_k::DOUBLE * (n::DOUBLE - n_k::DOUBLE))) END AS chi2
  FROM cells),
top AS (SELECT {class_col}, (row_number() OVER (PARTITION BY {class_col} ORDER BY chi2 DESC, term))::INTEGER AS rank,
               term, chi2 FROM scores QUALIFY rank <= {k})"""


# Postings: one row per document row (repeats numbered apart) and distinct term.
_POSTINGS = _postings_sql(TERM_DOCS, "category", 75)

TERM_POSTINGS_SQL = f"{_POSTINGS} SELECT review_id, category, term FROM p"
TERM_CATEGORY_COUNTS_SQL = f"{_POSTINGS} SELECT category, term, a::BIGINT AS a FROM a"
TERM_DOCUMENT_FREQUENCY_SQL = f"{_POSTINGS} SELECT term, n_t::BIGINT AS n_t FROM nt"
CONTINGENCY_TABLE_SQL = f"""{_POSTINGS} SELECT category, term, a::BIGINT AS a, (n_t - a)::BIGINT AS b,
  (n_k - a)::BIGINT AS c, (n - n_t - n_k + a)::BIGINT AS d, n::BIGINT AS n FROM cells"""
CHI_SQUARE_SCORES_SQL = f"{_POSTINGS} SELECT category, term, chi2 FROM scores"
TOP_TERMS_PER_CATEGORY_SQL = f"{_POSTINGS} SELECT category, rank, term, chi2 FROM top"
DISCRIMINATIVE_TERMS_SQL = TOP_TERMS_PER_CATEGORY_SQL
MERGED_DICTIONARY_SQL = f"""{_POSTINGS} SELECT (row_number() OVER (ORDER BY term))::INTEGER AS position, term
FROM (SELECT DISTINCT term FROM top)"""

RATING_DISCRIMINATIVE_TERMS_SQL = _postings_sql(
    "SELECT review_id, overall AS rating, review_text FROM reviews "
    "WHERE review_text IS NOT NULL AND review_text <> '' AND overall IS NOT NULL", "rating", 75) + \
    " SELECT rating, rank, term, chi2 FROM top"
PRODUCT_DISCRIMINATIVE_TERMS_SQL = _postings_sql(
    "SELECT review_id, product_id, review_text FROM reviews WHERE review_text IS NOT NULL AND review_text <> ''",
    "product_id", 10) + " SELECT product_id, rank, term, chi2 FROM top"

ATTACH_TERM_TOTALS_SQL = f"{_POSTINGS} SELECT category, term, a::BIGINT AS a, n_t::BIGINT AS n_t FROM cells"
ATTACH_CATEGORY_TOTALS_SQL = f"{_POSTINGS} SELECT category, term, a::BIGINT AS a, n_k::BIGINT AS n_k, n::BIGINT AS n FROM cells"
DROP_SHORT_TOKENS_SQL = TOKENIZE_TERMS_SQL
LOWERCASE_TEXT_SQL = (f"SELECT review_id, {LOWER_TEXT} AS text "
                      f"FROM (SELECT review_id, any_value(review_text) AS review_text FROM reviews GROUP BY review_id)")
