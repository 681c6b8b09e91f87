SELECT coalesce(CAST(ts_ms AS VARCHAR), 'null') || ',' || coalesce(key, 'null') || ','
       || coalesce(CAST(value AS VARCHAR), 'null') AS line
FROM series_points
