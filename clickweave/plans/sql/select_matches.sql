WITH clean AS (
  SELECT DISTINCT seq, lower(user_id) AS user_id, kind,
         CASE WHEN kind = 'button' THEN elem END AS elem, ts_ms
  FROM click_events
  WHERE regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND kind IN ('login', 'logout', 'button')
    AND (kind <> 'button' OR elem IN ('AddCredit', 'RequestCard'))
    AND ts_ms IS NOT NULL
)
SELECT struct_pack(seq := a.seq, user_id := a.user_id, kind := a.kind, elem := a.elem, ts_ms := a.ts_ms) AS login,
       struct_pack(seq := b.seq, user_id := b.user_id, kind := b.kind, elem := b.elem, ts_ms := b.ts_ms) AS logout,
       b.ts_ms - a.ts_ms AS gap_ms
FROM clean a JOIN clean b ON a.user_id = b.user_id AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq)) AND b.ts_ms - a.ts_ms < 5000
WHERE a.kind = 'login' AND b.kind = 'logout'
