WITH events AS ({{dedupe_click_events}}),
cards AS (
  SELECT user_id, max((ts_ms, seq)) AS card FROM events WHERE elem = 'RequestCard' GROUP BY user_id
)
SELECT user_id, min(ts_ms) AS since_ms, max(ts_ms) AS last_ms, count(*) AS n_add_credit, bool_or(card IS NOT NULL) AS requested_before
FROM events LEFT JOIN cards USING (user_id)
WHERE elem = 'AddCredit' AND (card IS NULL OR (ts_ms, seq) > card)
GROUP BY user_id
