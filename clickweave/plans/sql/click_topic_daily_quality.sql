WITH decoded AS ({{decode_clicks}}),
records AS (
  SELECT DISTINCT "offset" * 1024 + "partition" AS seq, "partition",
         CAST(epoch_ms("timestamp") // 86400000 * 86400000 AS BIGINT) AS day_ms
  FROM click_topic WHERE topic = 'ClickStream'
), totals AS (
  SELECT day_ms, "partition", count(*) AS n_records FROM records GROUP BY ALL
), failed AS (
  SELECT day_ms, "partition", error, count(*) AS n FROM records JOIN decoded USING (seq) WHERE error IS NOT NULL GROUP BY ALL
), errors AS (
  SELECT unnest(['null_value', 'bad_json', 'bad_user_id', 'bad_kind', 'bad_elem', 'bad_ts']) AS error
)
SELECT day_ms, "partition", error, coalesce(n, 0) AS n_failed, n_records, coalesce(n, 0) / n_records AS share
FROM totals CROSS JOIN errors LEFT JOIN failed USING (day_ms, "partition", error)
