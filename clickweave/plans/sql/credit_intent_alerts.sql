WITH clean AS (
  SELECT DISTINCT seq, lower(user_id) AS user_id, kind,
         CASE WHEN kind = 'button' THEN elem END AS elem, ts_ms
  FROM click_events
  WHERE regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND kind IN ('login', 'logout', 'button')
    AND (kind <> 'button' OR elem IN ('AddCredit', 'RequestCard'))
    AND ts_ms IS NOT NULL
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS second_seq, b.ts_ms - a.ts_ms AS gap_ms, 'User: ' || a.user_id || ' probably wants a credit' AS message
FROM clean a JOIN clean b ON a.user_id = b.user_id AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq))
WHERE a.kind = 'button' AND a.elem = 'AddCredit' AND b.kind = 'button' AND b.elem = 'RequestCard'
