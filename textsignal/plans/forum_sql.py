"""DuckDB SQL stating what the forum queries return, over views named after the tables."""

from textsignal.functions.text import ENGLISH_STOP_WORDS

_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

# Distinct rows, index-matching thread ids and the usable rows of those threads.
FORUM_CTE = """
WITH posts AS (
  SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY _c0) = 1
),
matching AS (
  SELECT DISTINCT id FROM forum_posts
  WHERE title IS NOT NULL
    AND (contains(lower(title), 'sp500') OR contains(lower(title), 's&p500'))
),
usable AS (
  SELECT p.*, CAST(timezone('UTC', p."timestamp") AS DATE) AS date_stock
  FROM posts p
  WHERE p.comment IS NOT NULL AND p.sp500 IS NOT NULL AND NOT isnan(p.sp500)
    AND p."timestamp" IS NOT NULL
),
docs AS (
  SELECT date_stock, sp500 AS move,
         CAST(count(*) AS BIGINT) AS comments,
         string_agg(lower(comment), ' ' ORDER BY "timestamp", _c0) AS raw_comment
  FROM usable WHERE id IN (SELECT id FROM matching)
  GROUP BY date_stock, sp500
),
corpus AS (
  SELECT date_stock, move, CASE WHEN move > 0 THEN 1 ELSE 0 END AS label,
         translate(raw_comment, '!"#$%&''()*+,-./:;<=>?@[\\]^_{|}~', '  ') AS comment
  FROM docs
)
"""

KEYWORD_FILTER_SQL = FORUM_CTE + """
SELECT _c0, id,
       contains(lower(title), 'sp500') OR contains(lower(title), 's&p500') AS matches
FROM posts WHERE title IS NOT NULL
"""

DIRECTION_LABEL_SQL = FORUM_CTE + """
SELECT _c0, sp500,
       CASE WHEN sp500 IS NULL OR isnan(sp500) THEN NULL WHEN sp500 > 0 THEN 1 ELSE 0 END AS label
FROM posts
"""

CLEAN_POSTS_SQL = FORUM_CTE + """
SELECT _c0, id, date_stock, sp500, lower(comment) AS comment FROM usable
"""

THREAD_FILTER_SQL = FORUM_CTE + """
SELECT * FROM posts WHERE id IN (SELECT id FROM matching)
"""

DAILY_DOCUMENTS_SQL = FORUM_CTE + """
SELECT date_stock, move, comments, raw_comment AS comment FROM docs
"""

TOPIC_CORPUS_SQL = FORUM_CTE + "SELECT date_stock, move, label, comment FROM corpus"

POST_TOPIC_CORPUS_JOB_SQL = TOPIC_CORPUS_SQL

DAY_LOOKUP_SQL = FORUM_CTE + """
SELECT date_stock, move, label, comment FROM corpus WHERE date_stock = DATE '2022-05-04'
"""

STRIP_PUNCTUATION_SQL = FORUM_CTE + """
SELECT _c0, translate(comment, '!"#$%&''()*+,-./:;<=>?@[\\]^_{|}~', '  ') AS clean
FROM posts WHERE comment IS NOT NULL
"""

REGEX_TOKENS_SQL = FORUM_CTE + """
SELECT _c0, regexp_extract_all(lower(comment), '[a-z0-9_]+') AS tokens
FROM posts WHERE comment IS NOT NULL
"""

STOP_WORDS_SQL = FORUM_CTE + f"""
SELECT _c0,
       list_filter(regexp_extract_all(lower(comment), '[a-z0-9_]+'),
                   lambda t: NOT list_contains([{_STOP_LIST}], t)) AS words
FROM posts WHERE comment IS NOT NULL
"""

PREVIEW_SQL = """
SELECT * FROM forum_posts ORDER BY _c0 LIMIT 20
"""

TOPIC_KEYWORDS_CTE = """
WITH posts AS (
  SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY _c0) = 1
),
kw AS (
  SELECT DISTINCT trim(topic, e' \\t\\r\\n') AS topic, lower(trim(keyword, e' \\t\\r\\n')) AS keyword
  FROM topic_keywords
),
hits AS (
  SELECT DISTINCT k.topic, p.id
  FROM forum_posts p JOIN kw k ON contains(lower(p.title), k.keyword)
  WHERE p.title IS NOT NULL
)
"""

TOPIC_THREADS_SQL = TOPIC_KEYWORDS_CTE + """
SELECT h.topic, h.id, CAST(count(*) AS BIGINT) AS rows
FROM hits h JOIN posts p ON p.id = h.id
GROUP BY h.topic, h.id
"""

TOPIC_DAILY_MENTIONS_SQL = TOPIC_KEYWORDS_CTE + """
SELECT h.topic, CAST(timezone('UTC', p."timestamp") AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT p.id) AS BIGINT) AS threads
FROM hits h JOIN posts p ON p.id = h.id
WHERE p."timestamp" IS NOT NULL
GROUP BY 1, 2
"""

POST_TABLE_SQL = """
SELECT 'forum' AS source, id AS post_id, title, comment, "timestamp" AS ts
FROM (SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY _c0) = 1)
UNION ALL
SELECT 'tweet' AS source, CAST(tweet_id AS VARCHAR) AS post_id, NULL AS title, text AS comment,
       created_at AS ts
FROM (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1)
"""
