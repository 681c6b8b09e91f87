WITH pts AS (SELECT DISTINCT key, ts_ms, value FROM series_points WHERE key IS NOT NULL)
SELECT key, list(struct_pack(ts_ms := ts_ms, value := value) ORDER BY ts_ms, value NULLS FIRST) AS points,
       count(*) AS n_points
FROM pts GROUP BY key
