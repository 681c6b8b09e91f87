WITH clean AS (
  SELECT DISTINCT seq, lower(user_id) AS user_id, kind,
         CASE WHEN kind = 'button' THEN elem END AS elem, ts_ms
  FROM click_events
  WHERE regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND kind IN ('login', 'logout', 'button')
    AND (kind <> 'button' OR elem IN ('AddCredit', 'RequestCard'))
    AND ts_ms IS NOT NULL
)
SELECT seq, user_id AS uuid, elem, ts_ms AS timestamp FROM clean WHERE kind = 'button'
