WITH clean AS (
  SELECT DISTINCT seq, lower(user_id) AS user_id, kind,
         CASE WHEN kind = 'button' THEN elem END AS elem, ts_ms
  FROM click_events
  WHERE regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND kind IN ('login', 'logout', 'button')
    AND (kind <> 'button' OR elem IN ('AddCredit', 'RequestCard'))
    AND ts_ms IS NOT NULL
),
nxt AS (
  SELECT a.user_id, a.seq AS first_seq, a.ts_ms AS a_ts,
         arg_min(b.seq, (b.ts_ms, b.seq)) AS second_seq, min(b.ts_ms) AS b_ts
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq))
  WHERE a.kind = 'login' AND b.kind = 'logout'
  GROUP BY a.user_id, a.seq, a.ts_ms
)
SELECT user_id, first_seq, second_seq, b_ts - a_ts AS gap_ms,
       'User: ' || user_id || ' spent just ' || CAST((b_ts - a_ts) // 1000 AS VARCHAR) || ' seconds' AS message
FROM nxt WHERE b_ts - a_ts < 5000
