SELECT DISTINCT key FROM series_points WHERE key IS NOT NULL
