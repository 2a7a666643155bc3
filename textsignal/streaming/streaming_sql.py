"""DuckDB SQL stating what the stream jobs end with: each equals its batch counterpart."""

from textsignal.plans.forum_sql import TOPIC_CORPUS_SQL
from textsignal.plans.headlines_sql import LEXICON_PREDICT_SQL

FORUM_STREAM_INGEST_SQL = """
SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY _c0) = 1
"""

TWEET_STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
       CAST(count(DISTINCT tweet_id) AS BIGINT) AS posts,
       CAST(count(DISTINCT CASE WHEN retweet_of IS NOT NULL THEN tweet_id END) AS BIGINT) AS reposts,
       CAST(count(DISTINCT user_handle) AS BIGINT) AS authors
FROM tweets GROUP BY 1
"""

FORUM_STREAM_TOPIC_CORPUS_SQL = TOPIC_CORPUS_SQL

HEADLINE_STREAM_SCORING_SQL = LEXICON_PREDICT_SQL
