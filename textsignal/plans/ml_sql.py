"""DuckDB SQL stating what the exact classifier queries return, over views named after the tables.

Naive Bayes is stated in closed form: log prior ln((N_c + 1) / (N + 2)) and term
weight ln((n_cw + 1) / (n_c + |V|)), summed over a test document's term counts.
"""

from textsignal.plans.forum_sql import FORUM_CTE
from textsignal.plans.forum_sql import _STOP_LIST

# Documents with side and fold, stop-word-filtered tokens, term counts and vocabularies.
ML_CTE = FORUM_CTE + f""",
hashed AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(date_stock AS VARCHAR)), 1, 8)) AS UBIGINT) AS u
  FROM corpus
),
sided AS (
  SELECT *, CASE WHEN u < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS side,
         CAST(u % 3 AS INTEGER) AS fold
  FROM hashed
),
filtered AS (
  SELECT date_stock, move, label, side,
         list_filter(regexp_extract_all(lower(comment), '[a-z0-9_]+'),
                     lambda t: NOT list_contains([{_STOP_LIST}], t)) AS w
  FROM sided
),
doc_terms AS (
  SELECT date_stock, move, label, side, term, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT *, unnest(w) AS term FROM filtered)
  GROUP BY ALL
),
doc_grams AS (
  SELECT date_stock, move, label, side, term, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT *, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term
        FROM filtered)
  GROUP BY ALL
),
vocab AS (SELECT term FROM doc_terms WHERE side = 'train' GROUP BY term HAVING count(*) >= 2),
gram_vocab AS (SELECT term FROM doc_grams WHERE side = 'train' GROUP BY term HAVING count(*) >= 2)
"""


def _naive_bayes(terms: str, vocab: str) -> str:
    """Naive Bayes (smoothing 1) test predictions over the given term-count and vocabulary CTEs."""
    return f""",
nb_terms AS (SELECT t.* FROM {terms} t JOIN {vocab} v ON v.term = t.term),
classes AS (SELECT * FROM (VALUES (0), (1)) c(label)),
class_docs AS (
  SELECT c.label, count(s.label) AS n_docs
  FROM classes c LEFT JOIN (SELECT * FROM sided WHERE side = 'train') s ON s.label = c.label
  GROUP BY c.label
),
priors AS (
  SELECT label, ln((n_docs + 1.0) / ((SELECT sum(n_docs) FROM class_docs) + 2.0)) AS prior
  FROM class_docs
),
class_terms AS (
  SELECT c.label, v.term, coalesce(sum(t.n), 0) AS n_cw
  FROM classes c CROSS JOIN {vocab} v
  LEFT JOIN (SELECT * FROM nb_terms WHERE side = 'train') t ON t.term = v.term AND t.label = c.label
  GROUP BY c.label, v.term
),
class_sizes AS (SELECT label, sum(n_cw) AS n_c FROM class_terms GROUP BY label),
weights AS (
  SELECT t.label, t.term,
         ln((t.n_cw + 1.0) / (s.n_c + (SELECT count(*) FROM {vocab}))) AS weight
  FROM class_terms t JOIN class_sizes s ON s.label = t.label
),
joints AS (
  SELECT d.date_stock, d.move, d.label,
         (SELECT prior FROM priors WHERE label = 0)
           + coalesce(sum(CASE WHEN w.label = 0 THEN t.n * w.weight END), 0) AS j0,
         (SELECT prior FROM priors WHERE label = 1)
           + coalesce(sum(CASE WHEN w.label = 1 THEN t.n * w.weight END), 0) AS j1
  FROM (SELECT * FROM sided WHERE side = 'test') d
  LEFT JOIN nb_terms t ON t.date_stock = d.date_stock AND t.move = d.move
  LEFT JOIN weights w ON w.term = t.term
  GROUP BY d.date_stock, d.move, d.label
),
nb AS (
  SELECT date_stock, move, label,
         CASE WHEN j1 > j0 THEN 1.0 ELSE 0.0 END AS prediction,
         exp(j1 - greatest(j0, j1)) / (exp(j0 - greatest(j0, j1)) + exp(j1 - greatest(j0, j1)))
           AS probability
  FROM joints
)
"""


RANDOM_SPLIT_SQL = ML_CTE + "SELECT date_stock, move, side FROM sided"

FOLD_ASSIGNMENT_SQL = ML_CTE + "SELECT date_stock, move, fold FROM sided WHERE side = 'train'"

COUNT_VECTORS_SQL = ML_CTE + """
SELECT t.date_stock, t.move, t.term, t.n FROM doc_terms t JOIN vocab v ON v.term = t.term
"""

NGRAM_COUNTS_SQL = ML_CTE + """
SELECT date_stock, move, term AS ngram, n FROM doc_grams
"""

FEATURE_CHAIN_SQL = ML_CTE + """
SELECT s.date_stock, s.move, s.label, s.side,
       CAST(count(v.term) AS BIGINT) AS terms,
       CAST(coalesce(sum(CASE WHEN v.term IS NOT NULL THEN t.n END), 0) AS BIGINT) AS tokens
FROM sided s
LEFT JOIN doc_terms t ON t.date_stock = s.date_stock AND t.move = s.move
LEFT JOIN vocab v ON v.term = t.term
GROUP BY s.date_stock, s.move, s.label, s.side
"""

NAIVE_BAYES_SQL = ML_CTE + _naive_bayes("doc_terms", "vocab") + """
SELECT date_stock, move, label, prediction, probability FROM nb
"""

NGRAM_NAIVE_BAYES_SQL = ML_CTE + _naive_bayes("doc_grams", "gram_vocab") + """
SELECT date_stock, move, label, prediction, probability FROM nb
"""

AUC_HARD_SQL = ML_CTE + _naive_bayes("doc_terms", "vocab") + """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
            THEN (CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE)
                    / count(*) FILTER (WHERE label = 1)
                  + CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE)
                    / count(*) FILTER (WHERE label = 0)) / 2 END AS auc_hard
FROM nb
"""

AUC_SCORES_SQL = ML_CTE + _naive_bayes("doc_terms", "vocab") + """,
pairs AS (
  SELECT CASE WHEN p.probability > q.probability THEN 1.0
              WHEN p.probability = q.probability THEN 0.5 ELSE 0.0 END AS win
  FROM nb p, nb q WHERE p.label = 1 AND q.label = 0
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM nb) AS n,
       (SELECT avg(win) FROM pairs) AS auc_scores,
       (SELECT CASE WHEN count(*) > 0
                    THEN CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) END
        FROM nb) AS accuracy
"""
