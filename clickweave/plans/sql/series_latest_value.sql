SELECT key, max(ts_ms) AS ts_ms, arg_max(value, (ts_ms, value)) AS value
FROM series_points WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
