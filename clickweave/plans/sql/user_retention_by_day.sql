WITH days AS (
  SELECT DISTINCT user_id, CAST(floor(ts_ms / 86400000) AS BIGINT) AS day FROM ({{decode_clicks}}) WHERE error IS NULL
),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (
  SELECT first_day, count(*) AS n_users, unnest(range(first_day, (SELECT max(day) + 1 FROM days))) AS day
  FROM firsts GROUP BY first_day
)
SELECT first_day * 86400000 AS first_day_ms, CAST(day - first_day AS INTEGER) AS days_later, n_users,
       (SELECT count(*) FROM days JOIN firsts f USING (user_id) WHERE f.first_day = c.first_day AND days.day = c.day) AS n_active
FROM cohorts c
