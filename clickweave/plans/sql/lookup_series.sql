SELECT DISTINCT key, ts_ms, value FROM series_points WHERE key = 'app00-000.login'
