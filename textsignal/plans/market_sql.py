"""DuckDB SQL stating what the price queries return, over a view named ``price_quotes``."""

LATEST_BARS_CTE = """
WITH latest AS (
  SELECT * FROM price_quotes
  QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC, open DESC, high DESC, low DESC
  ) = 1
),
changes AS (
  SELECT symbol, trade_date, close,
         lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_date,
         lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
  FROM latest WHERE close IS NOT NULL
)
"""

PRICE_QUOTE_UPSERT_SQL = LATEST_BARS_CTE + """
SELECT symbol, trade_date, open, high, low, close, volume, fetched_at FROM latest
"""

PRICE_CHANGES_SQL = LATEST_BARS_CTE + """
SELECT symbol, trade_date, close, prev_date,
       CASE WHEN prev_close <> 0 THEN 100.0 * (close - prev_close) / prev_close END AS change_pct
FROM changes
"""

INDEX_MOVES_CTE = """
WITH index_bars AS (
  SELECT * FROM index_quotes
  QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST) = 1
),
index_steps AS (
  SELECT trade_date, close, lag(trade_date) OVER w AS prev_date,
         100.0 * (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS move
  FROM index_bars WHERE close IS NOT NULL AND NOT isnan(close)
  WINDOW w AS (ORDER BY trade_date)
),
index_moves AS (
  SELECT *, CASE WHEN move > 0 THEN 1 WHEN move <= 0 THEN 0 END AS label FROM index_steps
)
"""

INDEX_MOVE_LABELS_SQL = INDEX_MOVES_CTE + """
SELECT trade_date, close, prev_date, move, label FROM index_moves
"""

POSTS_WITH_MOVES_SQL = LATEST_BARS_CTE + """,
posts AS (
  SELECT _c0, id, CAST(timezone('UTC', "timestamp") AS DATE) AS date_stock
  FROM forum_posts WHERE "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _c0) = 1
)
SELECT p._c0, p.id, p.date_stock,
       CASE WHEN c.prev_close <> 0 THEN 100.0 * (c.close - c.prev_close) / c.prev_close END AS change_pct
FROM posts p LEFT JOIN changes c ON c.trade_date = p.date_stock AND c.symbol = 'XCJ'
"""

PRICE_QUOTE_VALIDATION_SQL = LATEST_BARS_CTE + """,
per_day AS (
  SELECT symbol, trade_date, count(*) AS versions
  FROM (SELECT DISTINCT * FROM price_quotes) GROUP BY symbol, trade_date
),
days AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS bars,
         CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS restated,
         min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM per_day GROUP BY symbol
),
calendar AS (SELECT DISTINCT trade_date FROM price_quotes)
SELECT d.symbol,
       (SELECT CAST(count(*) AS BIGINT) FROM price_quotes q WHERE q.symbol = d.symbol) AS rows,
       d.bars, d.restated,
       (SELECT CAST(count(*) AS BIGINT) FROM latest l WHERE l.symbol = d.symbol AND l.close IS NULL)
         AS null_close,
       d.first_date, d.last_date,
       (SELECT CAST(count(*) AS BIGINT) FROM calendar c
        WHERE c.trade_date BETWEEN d.first_date AND d.last_date
          AND c.trade_date NOT IN (SELECT trade_date FROM per_day p WHERE p.symbol = d.symbol))
         AS missing
FROM days d
"""

ATTACHED_MOVE_AUDIT_SQL = INDEX_MOVES_CTE + """,
posts AS (
  SELECT DISTINCT _c0, CAST(timezone('UTC', timestamp) AS DATE) AS day,
         CASE WHEN NOT isnan(sp500) THEN sp500 END AS move
  FROM forum_posts WHERE timestamp IS NOT NULL
)
SELECT p.day, CAST(count(*) AS BIGINT) AS posts, CAST(count(*) - count(p.move) AS BIGINT) AS missing,
       min(p.move) AS low, max(p.move) AS high, any_value(m.move) AS stored_move,
       CAST(count(*) FILTER (WHERE (p.move > 0) <> (m.move > 0)) AS BIGINT) AS conflicts
FROM posts p LEFT JOIN index_moves m ON m.trade_date = p.day GROUP BY p.day
"""
