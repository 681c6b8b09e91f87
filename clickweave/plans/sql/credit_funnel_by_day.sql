SELECT start_ms // 86400000 * 86400000 AS day_ms, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE n_add_credit > 0) AS n_add_credit,
       count(*) FILTER (WHERE credit_intent) AS n_credit_intent
FROM (
{{user_sessions_job}}
)
GROUP BY 1
