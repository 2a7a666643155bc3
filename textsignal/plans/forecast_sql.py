"""DuckDB SQL stating what the forecast queries return: every model is learned anew from its past."""

from textsignal.plans.market_sql import INDEX_MOVES_CTE
from textsignal.plans.stocks_sql import _PREPARED, _TERMS

_FORECAST_CTE = INDEX_MOVES_CTE + f""",
days AS (
  SELECT trade_date, lead(trade_date) OVER w AS target_date, lead(move) OVER w AS move, lead(label) OVER w AS label
  FROM index_moves WINDOW w AS (ORDER BY trade_date)
),
texts AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, {_PREPARED.format(text="comment")} AS text
  FROM (SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY _c0) = 1)
  WHERE comment IS NOT NULL AND timestamp IS NOT NULL AND id IN (
    SELECT id FROM forum_posts WHERE lower(title) LIKE '%sp500%' OR lower(title) LIKE '%s&p500%')
  UNION ALL
  SELECT CAST(timezone('UTC', created_at) AS DATE), {_PREPARED.format(text="text")}
  FROM (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1)
),
dated AS (SELECT d.trade_date, t.text FROM texts t ASOF JOIN days d ON t.day >= d.trade_date),
docs AS (
  SELECT d.*, p.posts FROM days d
  JOIN (SELECT trade_date, CAST(count(*) AS BIGINT) AS posts FROM dated GROUP BY trade_date) p USING (trade_date)
),
terms AS (
  SELECT trade_date, term, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT trade_date, unnest({_TERMS.format(text="text")}) AS term FROM dated) GROUP BY ALL
),
learned AS (
  SELECT d.trade_date, t.term, coalesce(sum(t.n) FILTER (WHERE e.label = 1), 0) AS up,
         coalesce(sum(t.n) FILTER (WHERE e.label = 0), 0) AS down
  FROM docs d JOIN docs e ON e.trade_date < d.trade_date AND e.label IS NOT NULL
  JOIN terms t ON t.trade_date = e.trade_date
  GROUP BY d.trade_date, t.term HAVING count(*) >= 2
),
sizes AS (SELECT trade_date, sum(up) AS up, sum(down) AS down, count(*) AS v FROM learned GROUP BY trade_date),
parts AS (
  SELECT t.trade_date, t.term, t.n,
         t.n * (ln((l.up + 1.0) / (s.up + s.v)) - ln((l.down + 1.0) / (s.down + s.v))) AS contribution
  FROM terms t JOIN learned l ON l.trade_date = t.trade_date AND l.term = t.term
  JOIN sizes s ON s.trade_date = t.trade_date
),
margins AS (
  SELECT d.*, ln(((SELECT count(*) FROM docs e WHERE e.trade_date < d.trade_date AND e.label = 1) + 1.0)
                 / ((SELECT count(*) FROM docs e WHERE e.trade_date < d.trade_date AND e.label = 0) + 1.0))
              + coalesce((SELECT sum(contribution) FROM parts p WHERE p.trade_date = d.trade_date), 0) AS margin
  FROM docs d
),
forecasts AS (
  SELECT trade_date, target_date, posts, move, label, CASE WHEN margin > 1e-9 THEN 1.0 ELSE 0.0 END AS prediction,
         1 / (1 + exp(-margin)) AS probability
  FROM margins
)
"""

INDEX_FORECAST_SQL = _FORECAST_CTE + "SELECT * FROM forecasts"

FORECAST_TERMS_SQL = _FORECAST_CTE + """
SELECT trade_date, CAST(row_number() OVER (
         PARTITION BY trade_date ORDER BY abs(round(contribution, 9)) DESC, term) AS INTEGER) AS rank,
       term, n, round(contribution, 9) AS contribution
FROM parts QUALIFY rank <= 10
"""

FORECAST_BACKTEST_SQL = _FORECAST_CTE + """,
steps AS (
  SELECT strategy, target_date, held, CASE WHEN held THEN 1 + move / 100 ELSE 1.0 END AS step
  FROM (SELECT 'forecast' AS strategy, target_date, move, prediction = 1 AS held FROM forecasts
        UNION ALL SELECT 'hold', target_date, move, true FROM forecasts)
  WHERE move IS NOT NULL
),
worth AS (SELECT *, product(step) OVER (PARTITION BY strategy ORDER BY target_date) AS value FROM steps),
peaks AS (SELECT *, greatest(1.0, max(value) OVER (PARTITION BY strategy ORDER BY target_date)) AS peak FROM worth)
SELECT s.strategy, CAST(count(p.strategy) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE held) AS BIGINT) AS held,
       coalesce(100 * (arg_max(value, target_date) - 1), 0) AS total_return,
       coalesce(max(100 * (peak - value) / peak), 0) AS max_drawdown
FROM (VALUES ('forecast'), ('hold')) s(strategy) LEFT JOIN peaks p ON p.strategy = s.strategy
GROUP BY s.strategy
"""
