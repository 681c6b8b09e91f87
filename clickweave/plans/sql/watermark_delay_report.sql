WITH late AS ({{out_of_order_events}}),
matches AS (
  SELECT alert, greatest(coalesce(a.behind_ms, 0), coalesce(b.behind_ms, 0)) AS behind_ms
  FROM ({{cep_alert_job}}) m LEFT JOIN late a ON a.seq = m.first_seq LEFT JOIN late b ON b.seq = m.second_seq
),
delays AS (SELECT CAST(unnest([1, 1000, 60000, 3600000, 86400000]) AS BIGINT) AS delay_ms)
SELECT delay_ms,
       (SELECT count(*) FROM late WHERE behind_ms > delay_ms) AS n_late,
       (SELECT count(*) FROM matches WHERE behind_ms > delay_ms AND alert = 'short_session') AS n_short_session,
       (SELECT count(*) FROM matches WHERE behind_ms > delay_ms AND alert = 'credit_intent') AS n_credit_intent
FROM delays
