"""Expected-result SQL (DuckDB dialect) for the classifier features fitted on all
classifier documents, over tables named ``reviews`` and ``stopword_lines``.
Tests compare the Spark jobs with these."""

from termsift.operators.terms_sql import DELIMITED_PATTERN, LOWER_TEXT
from termsift.sources.corpus_sql import MODEL_DOCS, STOPWORD_TABLE_SQL

LABEL_INDEX_SQL = f"""SELECT category, count(*)::BIGINT AS n,
  (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS label
FROM ({MODEL_DOCS}) GROUP BY category"""

_VOCAB = f"""WITH stop AS ({STOPWORD_TABLE_SQL}),
d AS (SELECT row_number() OVER () AS rid, * FROM ({MODEL_DOCS})),
t AS (SELECT rid, review_id, tok FROM (
        SELECT rid, review_id, unnest(regexp_split_to_array({LOWER_TEXT}, '{DELIMITED_PATTERN}')) AS tok FROM d)
      WHERE length(tok) >= 1 AND tok NOT IN (SELECT word FROM stop)),
c AS (SELECT tok AS term, count(*) AS tf, count(DISTINCT rid) AS df FROM t GROUP BY tok),
vocab AS (SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS term_index, term,
                 tf::BIGINT AS tf, df::BIGINT AS df
          FROM (SELECT * FROM c WHERE df >= 5 ORDER BY tf DESC, term LIMIT 5000)),
idf AS (SELECT term_index, term, ln(((SELECT count(*) FROM d) + 1)::DOUBLE / (df + 1)) AS idf FROM vocab),
one AS (SELECT review_id, any_value(rid) AS rid FROM d GROUP BY review_id),
counts AS (SELECT t.review_id, v.term_index, count(*)::BIGINT AS count
           FROM t JOIN one USING (rid) JOIN vocab v ON v.term = t.tok GROUP BY t.review_id, v.term_index)"""

VOCABULARY_SQL = f"{_VOCAB} SELECT term_index, term, tf, df FROM vocab"
IDF_WEIGHTS_SQL = f"{_VOCAB} SELECT term_index, term, idf FROM idf"
TERM_COUNT_VECTORS_SQL = f"{_VOCAB} SELECT review_id, term_index, count FROM counts"
TFIDF_VECTORS_SQL = f"""{_VOCAB} SELECT review_id, term_index, count * idf AS value
FROM counts JOIN idf USING (term_index)"""
