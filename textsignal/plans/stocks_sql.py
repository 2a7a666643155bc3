"""DuckDB SQL stating what the per-stock and saved-model queries return."""

from textsignal.plans.forum_sql import _STOP_LIST, TOPIC_KEYWORDS_CTE
from textsignal.plans.market_sql import LATEST_BARS_CTE
from textsignal.plans.ml_sql import ML_CTE, _naive_bayes

_PREPARED = """translate(lower({text}), '!"#$%&''()*+,-./:;<=>?@[\\]^_{{|}}~', '  ')"""
_TERMS = (
    "list_filter(regexp_extract_all({text}, '[a-z0-9_]+'), "
    f"lambda t: NOT list_contains([{_STOP_LIST}], t))"
)

STOCK_DIRECTION_SQL = TOPIC_KEYWORDS_CTE + "," + LATEST_BARS_CTE.strip()[len("WITH"):] + f""",
comments AS (
  SELECT h.topic AS symbol, c.trade_date AS date_stock,
         100.0 * (c.close - c.prev_close) / nullif(c.prev_close, 0) AS move,
         {_PREPARED.format(text="p.comment")} AS text
  FROM posts p JOIN hits h ON h.id = p.id
  JOIN changes c ON c.symbol = h.topic AND c.trade_date = CAST(timezone('UTC', p."timestamp") AS DATE)
  WHERE p.comment IS NOT NULL AND p."timestamp" IS NOT NULL
),
docs AS (
  SELECT symbol, date_stock, move, CAST(count(*) AS BIGINT) AS comments,
         CASE WHEN move > 0 THEN 1 ELSE 0 END AS label,
         CAST(('0x' || substr(md5('42:' || CAST(date_stock AS VARCHAR)), 1, 8)) AS UBIGINT)
           < 0.7 * 4294967296 AS train
  FROM comments WHERE move IS NOT NULL GROUP BY symbol, date_stock, move
),
terms AS (
  SELECT d.symbol, d.date_stock, d.label, d.train, t.term, count(*) AS n
  FROM (SELECT symbol, date_stock, unnest({_TERMS.format(text="text")}) AS term FROM comments) t
  JOIN docs d ON d.symbol = t.symbol AND d.date_stock = t.date_stock
  GROUP BY ALL
),
learned AS (
  SELECT symbol, term, coalesce(sum(n) FILTER (WHERE label = 1), 0) AS up,
         coalesce(sum(n) FILTER (WHERE label = 0), 0) AS down
  FROM terms WHERE train GROUP BY symbol, term HAVING count(*) >= 2
),
sizes AS (SELECT symbol, sum(up) AS up, sum(down) AS down, count(*) AS v FROM learned GROUP BY symbol),
classes AS (
  SELECT symbol, count(*) FILTER (WHERE label = 1) AS up, count(*) FILTER (WHERE label = 0) AS down
  FROM docs WHERE train GROUP BY symbol
),
joints AS (
  SELECT d.symbol, d.date_stock, d.comments, d.move, d.label,
         coalesce(ln((any_value(c.up) + 1.0) / (any_value(c.down) + 1.0)), 0)
           + coalesce(sum(t.n * (ln((l.up + 1.0) / (s.up + s.v)) - ln((l.down + 1.0) / (s.down + s.v)))), 0)
           AS margin
  FROM docs d LEFT JOIN classes c ON c.symbol = d.symbol
  LEFT JOIN terms t ON t.symbol = d.symbol AND t.date_stock = d.date_stock
  LEFT JOIN learned l ON l.symbol = t.symbol AND l.term = t.term
  LEFT JOIN sizes s ON s.symbol = l.symbol
  WHERE NOT d.train
  GROUP BY d.symbol, d.date_stock, d.comments, d.move, d.label
)
SELECT symbol, date_stock, comments, move, label,
       CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction, 1 / (1 + exp(-margin)) AS probability
FROM joints
"""

SAVED_MODEL_SCORING_SQL = ML_CTE + _naive_bayes("doc_terms", "vocab") + f""",
short_posts AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, {_PREPARED.format(text="text")} AS text
  FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1
),
day_terms AS (
  SELECT day, term, count(*) AS n
  FROM (SELECT day, unnest({_TERMS.format(text="text")}) AS term FROM short_posts)
  WHERE term IN (SELECT term FROM vocab) GROUP BY day, term
),
differences AS (
  SELECT term, sum(CASE WHEN label = 1 THEN weight ELSE -weight END) AS weight FROM weights GROUP BY term
),
day_sums AS (
  SELECT t.day, CAST(sum(t.n) AS BIGINT) AS tokens, sum(t.n * d.weight) AS weight
  FROM day_terms t JOIN differences d ON d.term = t.term GROUP BY t.day
),
margins AS (
  SELECT p.day, CAST(count(*) AS BIGINT) AS posts, coalesce(any_value(s.tokens), 0) AS tokens,
         coalesce(any_value(s.weight), 0)
           + (SELECT sum(CASE WHEN label = 1 THEN prior ELSE -prior END) FROM priors) AS margin
  FROM short_posts p LEFT JOIN day_sums s ON s.day = p.day GROUP BY p.day
)
SELECT day, posts, tokens, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction,
       1 / (1 + exp(-margin)) AS probability
FROM margins
"""
