WITH levels AS (
  SELECT key, ts_ms, max(value) AS level FROM series_points
  WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, ts_ms
), steps AS (
  SELECT key, ts_ms, level, lag(level) OVER (PARTITION BY key ORDER BY ts_ms) AS before FROM levels
)
SELECT key, CAST(ts_ms // 3600000 * 3600000 AS BIGINT) AS hour_ms,
       CAST(sum(CASE WHEN before IS NULL OR level < before THEN level ELSE level - before END) AS BIGINT) AS increase
FROM steps GROUP BY ALL
