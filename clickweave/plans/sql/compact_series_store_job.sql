WITH points AS (
  SELECT DISTINCT key, ts_ms, value FROM series_points WHERE key IS NOT NULL AND value IS NOT NULL
), border AS (
  SELECT (max(ts_ms) // 86400000 - 6) * 86400000 AS first_recent FROM points
), levels AS (
  SELECT key, ts_ms, max(value) AS value FROM points GROUP BY key, ts_ms
), steps AS (
  SELECT *, lag(value) OVER series AS before, lead(value) OVER series AS after,
         lead(ts_ms) OVER series // 3600000 AS next_hour
  FROM levels WINDOW series AS (PARTITION BY key ORDER BY ts_ms)
)
SELECT key, ts_ms, value FROM points, border WHERE ts_ms >= first_recent
UNION ALL
SELECT key, ts_ms, value FROM steps, border
WHERE ts_ms < first_recent
  AND (next_hour IS NULL OR next_hour > ts_ms // 3600000 OR after < value OR before > value)
