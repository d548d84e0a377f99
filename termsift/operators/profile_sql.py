"""Expected-result SQL (DuckDB dialect) for the corpus profiles, over tables named
``reviews`` and ``stopword_lines``.  Tests compare the Spark jobs with these."""

from termsift.operators.terms_sql import DELIMITED_PATTERN, LOWER_TEXT, TERMS_PATTERN, WORDS_PATTERN
from termsift.sources.corpus_sql import MODEL_DOCS, STOPWORD_TABLE_SQL, TERM_DOCS

_TOKENS = f"""WITH stop AS ({STOPWORD_TABLE_SQL}),
d AS (SELECT row_number() OVER () AS rid, * FROM ({TERM_DOCS})),
t AS (SELECT rid, review_id, category, tok FROM (
        SELECT rid, review_id, category, unnest(regexp_split_to_array({LOWER_TEXT}, '{TERMS_PATTERN}')) AS tok FROM d)
      WHERE length(tok) >= 2)"""

REVIEW_TOKEN_STATS_SQL = f"""{_TOKENS},
len AS (SELECT d.rid, d.category, count(t.tok) FILTER (WHERE t.tok NOT IN (SELECT word FROM stop)) AS n
        FROM d LEFT JOIN t USING (rid) GROUP BY d.rid, d.category)
SELECT category, count(*)::BIGINT AS n_docs, sum(n)::BIGINT AS n_tokens,
       count(*) FILTER (WHERE n = 0)::BIGINT AS n_empty_docs, max(n)::BIGINT AS max_tokens,
       sum(n)::DOUBLE / count(*) AS mean_tokens
FROM len GROUP BY category"""

STOPWORD_COVERAGE_SQL = f"""{_TOKENS},
hits AS (SELECT tok AS word, count(*) AS occ, count(DISTINCT rid) AS docs FROM t GROUP BY tok)
SELECT s.word, coalesce(h.occ, 0)::BIGINT AS n_occurrences, coalesce(h.docs, 0)::BIGINT AS n_documents
FROM stop s LEFT JOIN hits h USING (word)"""

CATEGORY_TERM_FREQUENCY_SQL = f"""{_TOKENS}
SELECT category, tok AS term, count(*)::BIGINT AS n_occurrences FROM t
WHERE tok NOT IN (SELECT word FROM stop) GROUP BY category, tok"""

TFIDF_TOP_TERMS_PER_REVIEW_SQL = f"""{_TOKENS},
kept AS (SELECT * FROM t WHERE tok NOT IN (SELECT word FROM stop)),
nt AS (SELECT tok, count(DISTINCT rid) AS n_t FROM kept GROUP BY tok),
one AS (SELECT review_id, any_value(rid) AS rid FROM d GROUP BY review_id),
tf AS (SELECT k.review_id, k.tok, count(*) AS tf FROM kept k JOIN one USING (rid) GROUP BY k.review_id, k.tok),
w AS (SELECT review_id, tok AS term, tf * ln(((SELECT count(*) FROM d) + 1)::DOUBLE / (n_t + 1)) AS weight
      FROM tf JOIN nt USING (tok))
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY weight DESC, term))::INTEGER AS rank,
       term, weight FROM w QUALIFY rank <= 5"""


def _preset_tokens(name: str, pattern: str, min_len: int) -> str:
    return (f"SELECT category, '{name}' AS preset, tok FROM (SELECT category, "
            f"unnest(regexp_split_to_array({LOWER_TEXT}, '{pattern}')) AS tok FROM ({MODEL_DOCS})) "
            f"WHERE length(tok) >= {min_len}")


TOKENIZER_VOCABULARY_SIZES_SQL = f"""WITH toks AS (
  {_preset_tokens('terms', TERMS_PATTERN, 2)} UNION ALL
  {_preset_tokens('delimited', DELIMITED_PATTERN, 1)} UNION ALL
  {_preset_tokens('words', WORDS_PATTERN, 1)}),
sizes AS (SELECT category, preset, count(DISTINCT tok) AS n FROM toks GROUP BY category, preset),
grid AS (SELECT category, preset FROM (SELECT DISTINCT category FROM ({MODEL_DOCS})),
         (VALUES ('terms'), ('delimited'), ('words')) v(preset))
SELECT g.category, g.preset, coalesce(s.n, 0)::BIGINT AS n_distinct_tokens
FROM grid g LEFT JOIN sizes s USING (category, preset)"""
