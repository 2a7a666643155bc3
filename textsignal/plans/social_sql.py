"""DuckDB SQL stating what the sentiment queries return, over views named after the tables."""

from textsignal.plans.forum_sql import FORUM_CTE
from textsignal.plans.headlines_sql import HEADLINE_TOKENS_CTE
from textsignal.plans.market_sql import INDEX_MOVES_CTE

# Forum documents with word-list counts, and short posts per day with word-list counts.
SENTIMENT_CTE = FORUM_CTE + """,
lists AS (
  SELECT word,
         max(CASE WHEN polarity = 'positive' THEN 1 ELSE 0 END) AS is_pos,
         max(CASE WHEN polarity = 'negative' THEN 1 ELSE 0 END) AS is_neg
  FROM (SELECT DISTINCT lower(trim(word)) AS word, polarity FROM sentiment_words)
  GROUP BY word
),
doc_tokens AS (
  SELECT date_stock, move, unnest(regexp_extract_all(lower(comment), '[a-z0-9_]+')) AS token
  FROM corpus
),
forum_sentiment AS (
  SELECT c.date_stock, c.move, c.label,
         CAST(count(t.token) AS BIGINT) AS tokens,
         CAST(coalesce(sum(l.is_pos), 0) AS BIGINT) AS positive,
         CAST(coalesce(sum(l.is_neg), 0) AS BIGINT) AS negative
  FROM corpus c
  LEFT JOIN doc_tokens t ON t.date_stock = c.date_stock AND t.move = c.move
  LEFT JOIN lists l ON l.word = t.token
  GROUP BY c.date_stock, c.move, c.label
),
forum_scored AS (
  SELECT *, CASE WHEN positive + negative > 0
                 THEN CAST(positive - negative AS DOUBLE) / (positive + negative) END AS score
  FROM forum_sentiment
),
tweet_posts AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day
  FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1
),
tweet_tokens AS (
  SELECT tweet_id, day, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token
  FROM tweet_posts
),
tweet_counts AS (
  SELECT p.day, CAST(count(DISTINCT p.tweet_id) AS BIGINT) AS posts,
         CAST(coalesce(sum(l.is_pos), 0) AS BIGINT) AS positive,
         CAST(coalesce(sum(l.is_neg), 0) AS BIGINT) AS negative
  FROM tweet_posts p
  LEFT JOIN tweet_tokens t ON t.tweet_id = p.tweet_id
  LEFT JOIN lists l ON l.word = t.token
  GROUP BY p.day
),
tweet_scored AS (
  SELECT *, CASE WHEN positive + negative > 0
                 THEN CAST(positive - negative AS DOUBLE) / (positive + negative) END AS score
  FROM tweet_counts
)
"""

WORD_LIST_SENTIMENT_SQL = SENTIMENT_CTE + """
SELECT date_stock, move, tokens, positive, negative, score FROM forum_scored
"""

SENTIMENT_CORRELATION_SQL = SENTIMENT_CTE + """
SELECT CAST(count(*) AS BIGINT) AS days,
       CASE WHEN count(*) >= 2 AND max(score) <> min(score) AND max(move) <> min(move)
            THEN corr(score, move) END AS correlation,
       CAST(count(*) FILTER (WHERE move > 0) AS BIGINT) AS up_days,
       avg(score) FILTER (WHERE move > 0) AS mean_score_up,
       avg(score) FILTER (WHERE move <= 0) AS mean_score_down
FROM forum_scored WHERE score IS NOT NULL
"""

TWEET_DAILY_SENTIMENT_SQL = SENTIMENT_CTE + """
SELECT day, posts, positive, negative, score FROM tweet_scored
"""

SENTIMENT_MARKET_REPORT_SQL = SENTIMENT_CTE + """
SELECT f.date_stock, f.move, f.label, f.score AS forum_score,
       t.posts AS tweet_posts, t.score AS tweet_score
FROM forum_scored f LEFT JOIN tweet_scored t ON t.day = f.date_stock
"""

CASHTAG_DAILY_MENTIONS_SQL = """
WITH posts AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day
  FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1
),
tags AS (
  SELECT day, unnest(list_distinct(list_filter(regexp_extract_all(text, '\\$[A-Za-z]+'),
                                               lambda t: regexp_full_match(t, '\\$[A-Z]{1,5}'))))
         AS cashtag
  FROM posts
)
SELECT day, cashtag, CAST(count(*) AS BIGINT) AS posts FROM tags GROUP BY day, cashtag
"""

LEXICON_ON_POSTS_SQL = HEADLINE_TOKENS_CTE + "," + FORUM_CTE.strip()[len("WITH"):] + """,
post_words AS (
  SELECT date_stock, move, label, w AS word
  FROM (SELECT *, unnest(regexp_extract_all(lower(comment), '[0-9a-z]+')) AS w FROM corpus)
  WHERE w <> 'b'
),
post_scores AS (
  SELECT p.date_stock, p.move, min(p.label) AS label, sum(coalesce(l.score, 0.0)) AS score
  FROM post_words p LEFT JOIN lexicon l ON l.word = p.word
  GROUP BY p.date_stock, p.move
)
SELECT date_stock, move, label, score,
       CASE WHEN score > 1e-9 THEN 1 ELSE 0 END AS prediction,
       (CASE WHEN score > 1e-9 THEN 1 ELSE 0 END) = label AS correct
FROM post_scores
"""

TWEET_LEXICON_PREDICT_SQL = HEADLINE_TOKENS_CTE + "," + INDEX_MOVES_CTE.strip()[len("WITH"):] + """,
tweet_posts AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day
  FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1
),
tweet_words AS (
  SELECT day, w AS word
  FROM (SELECT day, unnest(regexp_extract_all(lower(text), '[0-9a-z]+')) AS w FROM tweet_posts)
  WHERE w <> 'b'
),
tweet_scores AS (
  SELECT w.day, sum(coalesce(l.score, 0.0)) AS score
  FROM tweet_words w LEFT JOIN lexicon l ON l.word = w.word GROUP BY w.day
)
SELECT s.day, (SELECT CAST(count(*) AS BIGINT) FROM tweet_posts p WHERE p.day = s.day) AS posts,
       s.score, CASE WHEN s.score > 1e-9 THEN 1 ELSE 0 END AS prediction, m.move, m.label,
       (CASE WHEN s.score > 1e-9 THEN 1 ELSE 0 END) = m.label AS correct
FROM tweet_scores s LEFT JOIN index_moves m ON m.trade_date = s.day
"""

# Short posts per day and cashtag with their word-list counts, and price changes per symbol.
CASHTAG_CTE = SENTIMENT_CTE + """,
latest AS (
  SELECT * FROM price_quotes
  QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC, open DESC, high DESC, low DESC
  ) = 1
),
changes AS (
  SELECT symbol, trade_date,
         100.0 * (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS change_pct
  FROM latest WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
post_polarity AS (
  SELECT p.tweet_id, p.day, any_value(p.text) AS text,
         CAST(coalesce(sum(l.is_pos), 0) AS BIGINT) AS positive,
         CAST(coalesce(sum(l.is_neg), 0) AS BIGINT) AS negative
  FROM tweet_posts p
  LEFT JOIN tweet_tokens t ON t.tweet_id = p.tweet_id
  LEFT JOIN lists l ON l.word = t.token
  GROUP BY p.tweet_id, p.day
),
tagged AS (
  SELECT day, positive, negative,
         unnest(list_distinct(list_filter(regexp_extract_all(text, '\\$[A-Za-z]+'),
                                          lambda t: regexp_full_match(t, '\\$[A-Z]{1,5}')))) AS cashtag
  FROM post_polarity
),
per_tag AS (
  SELECT day, cashtag, CAST(count(*) AS BIGINT) AS posts,
         CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(negative) AS BIGINT) AS negative
  FROM tagged GROUP BY day, cashtag
)
"""

STOCK_SENTIMENT_LEAD_SQL = CASHTAG_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS at FROM changes
),
scores AS (
  SELECT substr(cashtag, 2) AS symbol, day,
         CAST(positive - negative AS DOUBLE) / (positive + negative) AS score
  FROM per_tag WHERE positive + negative > 0
),
pairs AS (
  SELECT s.symbol, h.horizon, s.score, n.change_pct
  FROM scores s CROSS JOIN (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS horizon) h
  JOIN numbered n ON n.symbol = s.symbol AND n.change_pct IS NOT NULL
   AND n.at = h.horizon + (SELECT count(*) FROM changes c
                           WHERE c.symbol = s.symbol AND c.trade_date <= s.day)
)
SELECT symbol, horizon, CAST(count(*) AS BIGINT) AS days,
       CASE WHEN max(score) <> min(score) AND max(change_pct) <> min(change_pct)
            THEN corr(score, change_pct) END AS correlation
FROM pairs GROUP BY symbol, horizon
"""

CASHTAG_SENTIMENT_MOVES_SQL = CASHTAG_CTE + """
SELECT t.day, t.cashtag, t.posts, t.positive, t.negative,
       CASE WHEN t.positive + t.negative > 0
            THEN CAST(t.positive - t.negative AS DOUBLE) / (t.positive + t.negative) END AS score,
       c.change_pct
FROM per_tag t LEFT JOIN changes c ON c.symbol = substr(t.cashtag, 2) AND c.trade_date = t.day
"""

AUTHOR_CALL_ACCURACY_SQL = CASHTAG_CTE + """,
own_posts AS (SELECT DISTINCT tweet_id, user_handle FROM tweets WHERE retweet_of IS NULL),
calls AS (
  SELECT o.user_handle, p.day, p.positive > p.negative AS up,
         substr(unnest(list_distinct(list_filter(regexp_extract_all(p.text, '\\$[A-Za-z]+'),
                                                 lambda t: regexp_full_match(t, '\\$[A-Z]{1,5}')))), 2) AS symbol
  FROM post_polarity p JOIN own_posts o ON o.tweet_id = p.tweet_id
  WHERE p.positive <> p.negative
),
outcomes AS (
  SELECT c.user_handle, c.up, x.change_pct
  FROM calls c ASOF JOIN changes x ON x.symbol = c.symbol AND c.day < x.trade_date
)
SELECT user_handle, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE up = (change_pct > 0)) AS BIGINT) AS correct,
       count(*) FILTER (WHERE up = (change_pct > 0)) / count(*) AS accuracy
FROM outcomes WHERE change_pct <> 0 GROUP BY user_handle
"""
