SELECT key, ts_ms, CAST(0 AS BIGINT) AS value FROM series_points
