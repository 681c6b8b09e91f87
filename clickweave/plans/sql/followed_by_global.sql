WITH clean AS (
  SELECT DISTINCT seq, lower(user_id) AS user_id, kind,
         CASE WHEN kind = 'button' THEN elem END AS elem, ts_ms
  FROM click_events
  WHERE regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND kind IN ('login', 'logout', 'button')
    AND (kind <> 'button' OR elem IN ('AddCredit', 'RequestCard'))
    AND ts_ms IS NOT NULL
)
SELECT a.user_id AS first_user_id, b.user_id AS second_user_id, a.seq AS first_seq, b.seq AS second_seq,
       a.ts_ms AS first_ts_ms, b.ts_ms AS second_ts_ms
FROM clean a JOIN clean b ON (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq)) AND b.ts_ms - a.ts_ms < 5000
WHERE a.kind = 'login' AND b.kind = 'logout'
