"""DuckDB SQL stating what the headline queries return, over a view named ``headline_days``.

Each constant states what the query of the same name in ``plans.headlines`` returns.
"""

_SLOTS = ", ".join(f"top{i}" for i in range(1, 26))

# Valid distinct rows with their document label, and one row per word occurrence.
HEADLINE_TOKENS_CTE = f"""
WITH raw AS (SELECT DISTINCT * FROM headline_days),
dated AS (
  SELECT *, regexp_replace(date, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS d FROM raw
),
valid AS (
  SELECT edition,
         CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS day,
         label,
         concat_ws(' ', top1, {_SLOTS}) AS text
  FROM dated
  WHERE regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
    AND label IN (0, 1)
),
labelled AS (
  SELECT edition, day, min(label) OVER (PARTITION BY edition, day) AS label, label AS row_label, text
  FROM valid
),
tokens AS (
  SELECT edition, day, label, row_label,
         CASE WHEN day < DATE '2015-09-17' THEN 'train' ELSE 'test' END AS side,
         w AS word
  FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[0-9a-z]+')) AS w FROM labelled)
  WHERE w <> 'b'
),
counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS up,
         CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS down,
         CAST(count(*) AS BIGINT) AS total
  FROM tokens WHERE side = 'train' GROUP BY word
),
frequent AS (SELECT * FROM counts WHERE total > 100),
shares AS (
  SELECT word, up, down, total,
         CASE WHEN (SELECT sum(up) FROM frequent) > 0
              THEN CAST(up AS DOUBLE) * 100 / CAST((SELECT sum(up) FROM frequent) AS DOUBLE)
         END AS up_share,
         CASE WHEN (SELECT sum(down) FROM frequent) > 0
              THEN CAST(down AS DOUBLE) * 100 / CAST((SELECT sum(down) FROM frequent) AS DOUBLE)
         END AS down_share
  FROM frequent
),
clipped AS (
  SELECT *,
         CASE WHEN up_share < 1e-7 THEN 1e-7 WHEN up_share > 100 THEN 100.0 ELSE up_share END AS pos,
         CASE WHEN down_share < 1e-7 THEN 1e-7 WHEN down_share > 100 THEN 100.0 ELSE down_share END AS neg
  FROM shares
),
lexicon AS (
  SELECT word, up, down, total, pos, neg,
         CASE WHEN ln(pos) - ln(neg) < -0.5 THEN -0.5
              WHEN ln(pos) - ln(neg) > 0.5 THEN 0.5
              ELSE ln(pos) - ln(neg) END AS score
  FROM clipped
),
token_scores AS (
  SELECT t.edition, t.day, t.label, t.word, coalesce(l.score, 0.0) AS score
  FROM tokens t LEFT JOIN lexicon l ON t.word = l.word
  WHERE t.side = 'test'
),
doc_scores AS (
  SELECT edition, day, min(label) AS label, CAST(count(*) AS BIGINT) AS words, sum(score) AS score
  FROM token_scores GROUP BY edition, day
),
predictions AS (
  SELECT *, CASE WHEN score > 1e-9 THEN 1 ELSE 0 END AS prediction FROM doc_scores
),
vocab AS (
  SELECT word, CAST(count(*) AS BIGINT) AS up FROM tokens
  WHERE side = 'train' AND label = 1 GROUP BY word HAVING count(*) >= 50
),
vocab_index AS (
  SELECT word, CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS idx FROM vocab
),
sets AS (
  SELECT t.edition, t.day, min(t.label) AS label, min(t.side) AS side,
         list_sort(list(DISTINCT v.idx)) AS ids
  FROM tokens t JOIN vocab_index v ON t.word = v.word
  GROUP BY t.edition, t.day
),
pairs AS (
  SELECT a.edition, a.day, a.label, b.edition AS train_edition, b.day AS train_day,
         b.label AS train_label,
         CAST(len(list_intersect(a.ids, b.ids)) AS DOUBLE)
           / (len(a.ids) + len(b.ids) - len(list_intersect(a.ids, b.ids))) AS jaccard
  FROM sets a, sets b WHERE a.side = 'test' AND b.side = 'train'
),
nearest AS (
  SELECT * FROM pairs
  QUALIFY jaccard = max(jaccard) OVER (PARTITION BY edition, day)
)
"""

COMBINE_HEADLINES_SQL = f"""
SELECT edition, date, concat_ws(' ', top1, {_SLOTS}) AS text
FROM (SELECT DISTINCT * FROM headline_days)
"""

NORMALIZE_TEXT_SQL = f"""
SELECT edition, date,
       regexp_replace(lower(concat_ws(' ', top1, {_SLOTS})), '[^0-9a-z]', ' ', 'g') AS norm
FROM (SELECT DISTINCT * FROM headline_days)
"""

TOKENIZE_SQL = HEADLINE_TOKENS_CTE + "SELECT edition, day, row_label AS label, word FROM tokens"

HEADLINE_QUARANTINE_SQL = f"""
WITH dated AS (
  SELECT *, regexp_replace(date, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM headline_days)
),
judged AS (
  SELECT *, coalesce(regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                     AND try_strptime(d, '%Y-%m-%d') IS NOT NULL, false) AS has_day
  FROM dated
)
SELECT edition, date, label, {_SLOTS},
       CASE WHEN has_day THEN 'bad_label' ELSE 'bad_date' END AS reason
FROM judged WHERE NOT has_day OR label IS NULL OR label NOT IN (0, 1)
"""

TIME_SPLIT_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, min(label) AS label,
       CASE WHEN day < DATE '2015-09-17' THEN 'train' ELSE 'test' END AS side
FROM valid GROUP BY edition, day
"""

WORD_CLASS_COUNTS_SQL = HEADLINE_TOKENS_CTE + "SELECT word, up, down, total FROM counts"

FREQUENT_WORDS_SQL = HEADLINE_TOKENS_CTE + "SELECT word, up, down, total FROM frequent"

CLASS_SHARES_SQL = HEADLINE_TOKENS_CTE + "SELECT word, up_share, down_share FROM shares"

WORD_SCORES_SQL = HEADLINE_TOKENS_CTE + "SELECT word, total, pos, neg, score FROM lexicon"

TOKEN_SCORES_SQL = HEADLINE_TOKENS_CTE + "SELECT edition, day, label, word, score FROM token_scores"

DOCUMENT_SCORES_SQL = HEADLINE_TOKENS_CTE + "SELECT edition, day, label, words, score FROM doc_scores"

LEXICON_PREDICT_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, label, prediction, prediction = label AS correct FROM predictions
"""

LEXICON_ACCURACY_SQL = HEADLINE_TOKENS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0
            THEN CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) END AS accuracy
FROM predictions
"""

EDITION_ACCURACY_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS up_days,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) AS accuracy
FROM predictions GROUP BY edition
"""

TOP_FREQUENT_WORDS_SQL = HEADLINE_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total
FROM lexicon ORDER BY total DESC, word LIMIT 10
"""

TOP_POSITIVE_WORDS_SQL = HEADLINE_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, word) AS INTEGER) AS rank, word, score
FROM lexicon ORDER BY score DESC NULLS LAST, word LIMIT 10
"""

TOP_NEGATIVE_WORDS_SQL = HEADLINE_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY score ASC NULLS LAST, word) AS INTEGER) AS rank, word, score
FROM lexicon ORDER BY score ASC NULLS LAST, word LIMIT 10
"""

CLASS_VOCABULARY_SQL = HEADLINE_TOKENS_CTE + "SELECT word, up FROM vocab"

VOCABULARY_INDEX_SQL = HEADLINE_TOKENS_CTE + "SELECT word, idx FROM vocab_index"

WORD_SETS_SQL = HEADLINE_TOKENS_CTE + "SELECT edition, day, label, side, ids FROM sets"

JACCARD_PAIRS_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, train_edition, train_day, jaccard FROM pairs
"""

JACCARD_NEAREST_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, train_edition, train_day, jaccard FROM nearest
"""

JACCARD_PREDICT_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, train_edition, train_day, train_label AS prediction, label,
       train_label = label AS correct
FROM nearest
"""

JACCARD_ACCURACY_SQL = HEADLINE_TOKENS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE train_label = label) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0
            THEN CAST(count(*) FILTER (WHERE train_label = label) AS DOUBLE) / count(*) END AS accuracy,
       CAST(count(DISTINCT (edition, day)) AS BIGINT) AS test_documents
FROM nearest
"""

JACCARD_FIRST_TIE_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, train_edition, train_day, jaccard, train_label AS prediction, label
FROM nearest
QUALIFY row_number() OVER (PARTITION BY edition, day ORDER BY train_day, train_edition) = 1
"""

VOCABULARY_SIZE_SQL = HEADLINE_TOKENS_CTE + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM frequent) AS lexicon_words,
       (SELECT CAST(count(*) AS BIGINT) FROM vocab) AS vocabulary_words,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM forum_posts
        WHERE title IS NOT NULL
          AND (contains(lower(title), 'sp500') OR contains(lower(title), 's&p500')))
         AS matching_threads
"""

HEADLINE_WORD_SCORE_JOB_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, label, score, prediction FROM predictions
"""

HEADLINE_NEAREST_DAY_JOB_SQL = HEADLINE_TOKENS_CTE + """
SELECT edition, day, train_edition, train_day, jaccard, train_label AS prediction, label
FROM nearest
"""
