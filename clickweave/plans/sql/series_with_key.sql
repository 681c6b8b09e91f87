SELECT 'all' AS key, ts_ms, value FROM series_points
