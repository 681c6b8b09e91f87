WITH clicks AS (
{{dedupe_click_events}}
),
numbered AS (
  SELECT *, row_number() OVER in_order AS rn,
         count(*) FILTER (WHERE kind = 'login') OVER in_order AS n_login
  FROM clicks
  WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING)
),
closed AS (
  SELECT *, max(n_login) OVER (PARTITION BY user_id) AS last_login,
         count(*) FILTER (WHERE kind = 'logout') OVER (
           PARTITION BY user_id, n_login ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM numbered
)
SELECT max(seq) FILTER (WHERE kind = 'login') AS login_seq, user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       max(ts_ms) - min(ts_ms) AS duration_ms,
       CASE WHEN count(*) FILTER (WHERE kind = 'logout') > 0 THEN 'logout'
            WHEN n_login < last_login THEN 'login' ELSE 'open' END AS ended_by,
       count(*) FILTER (WHERE elem = 'AddCredit') AS n_add_credit,
       count(*) FILTER (WHERE elem = 'RequestCard') AS n_request_card,
       coalesce(min(rn) FILTER (WHERE elem = 'AddCredit') < max(rn) FILTER (WHERE elem = 'RequestCard'), false)
         AS credit_intent
FROM closed
WHERE n_login > 0 AND n_before = 0
GROUP BY user_id, n_login, last_login
