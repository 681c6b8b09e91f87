WITH records AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType,
         "offset" * 1024 + "partition" AS seq
  FROM click_topic
  WHERE topic = 'ClickStream'
),
texts AS (
  SELECT seq, "partition", "offset", value, try(decode(value)) AS txt FROM records
),
parsed AS (
  SELECT seq, "partition", "offset", value,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM texts
),
checked AS (
  SELECT seq, "partition", "offset", value, j,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN j IS NULL THEN 'bad_json'
      WHEN coalesce(json_type(j, '$.user_id') <> 'VARCHAR', true)
        OR NOT regexp_full_match(j ->> '$.user_id', '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_user_id'
      WHEN coalesce(json_type(j, '$.kind') <> 'VARCHAR', true)
        OR (j ->> '$.kind') NOT IN ('login', 'logout', 'button') THEN 'bad_kind'
      WHEN (j ->> '$.kind') = 'button' AND (coalesce(json_type(j, '$.elem') <> 'VARCHAR', true)
        OR (j ->> '$.elem') NOT IN ('AddCredit', 'RequestCard')) THEN 'bad_elem'
      WHEN coalesce(json_type(j, '$.ts_ms') NOT IN ('BIGINT', 'UBIGINT'), true)
        OR TRY_CAST(j ->> '$.ts_ms' AS BIGINT) IS NULL THEN 'bad_ts'
    END AS error
  FROM parsed
),
decoded AS (
  SELECT seq, "partition", "offset",
         CASE WHEN error IS NULL THEN lower(j ->> '$.user_id') END AS user_id,
         CASE WHEN error IS NULL THEN j ->> '$.kind' END AS kind,
         CASE WHEN error IS NULL AND (j ->> '$.kind') = 'button' THEN j ->> '$.elem' END AS elem,
         CASE WHEN error IS NULL THEN CAST(j ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
         error
  FROM checked
),
clean AS (SELECT seq, user_id, kind, elem, ts_ms FROM decoded WHERE error IS NULL)
SELECT 'short_session' AS alert, a.user_id, a.seq AS first_seq, b.seq AS second_seq, b.ts_ms - a.ts_ms AS gap_ms,
       'User: ' || a.user_id || ' spent just ' || CAST((b.ts_ms - a.ts_ms) // 1000 AS VARCHAR) || ' seconds' AS message
FROM clean a JOIN clean b ON a.user_id = b.user_id AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq)) AND b.ts_ms - a.ts_ms < 5000
WHERE a.kind = 'login' AND b.kind = 'logout'
UNION ALL
SELECT 'credit_intent' AS alert, a.user_id, a.seq, b.seq, b.ts_ms - a.ts_ms, 'User: ' || a.user_id || ' probably wants a credit'
FROM clean a JOIN clean b ON a.user_id = b.user_id AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq))
WHERE a.kind = 'button' AND a.elem = 'AddCredit' AND b.kind = 'button' AND b.elem = 'RequestCard'
