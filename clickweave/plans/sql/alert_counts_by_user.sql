WITH clean AS (
  SELECT DISTINCT seq, lower(user_id) AS user_id, kind,
         CASE WHEN kind = 'button' THEN elem END AS elem, ts_ms
  FROM click_events
  WHERE regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND kind IN ('login', 'logout', 'button')
    AND (kind <> 'button' OR elem IN ('AddCredit', 'RequestCard'))
    AND ts_ms IS NOT NULL
),
ss AS (
  SELECT a.user_id, count(*) AS n FROM clean a
  JOIN clean b ON a.user_id = b.user_id AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq)) AND b.ts_ms - a.ts_ms < 5000
  WHERE a.kind = 'login' AND b.kind = 'logout' GROUP BY a.user_id
),
ci AS (
  SELECT a.user_id, count(*) AS n FROM clean a
  JOIN clean b ON a.user_id = b.user_id AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq))
  WHERE a.kind = 'button' AND a.elem = 'AddCredit' AND b.kind = 'button' AND b.elem = 'RequestCard'
  GROUP BY a.user_id
),
users AS (SELECT user_id, count(*) AS n_clicks FROM clean GROUP BY user_id)
SELECT u.user_id, u.n_clicks, coalesce(ss.n, 0) AS n_short_sessions, coalesce(ci.n, 0) AS n_credit_intents
FROM users u LEFT JOIN ss USING (user_id) LEFT JOIN ci USING (user_id)
