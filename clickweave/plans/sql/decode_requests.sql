WITH reqs AS (SELECT DISTINCT request_id, body FROM dash_requests),
parsed AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM reqs
),
fields AS (
  SELECT request_id, j,
    CASE WHEN json_type(j, '$.range.from') = 'VARCHAR' THEN j ->> '$.range.from' END AS from_txt,
    CASE WHEN json_type(j, '$.range.to') = 'VARCHAR' THEN j ->> '$.range.to' END AS to_txt,
    CASE WHEN json_type(j, '$.interval') = 'VARCHAR' THEN j ->> '$.interval' END AS interval_txt,
    json_type(j, '$.targets') AS targets_type,
    json_type(j, '$.maxDataPoints') AS max_type
  FROM parsed
),
times AS (
  SELECT *,
    CASE WHEN regexp_full_match(from_txt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
         AND try_strptime(substr(from_txt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN epoch_ms(try_strptime(substr(from_txt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CAST(rpad(substr(coalesce(regexp_extract(from_txt, '\.(\d+)Z', 1), ''), 1, 3), 3, '0') AS BIGINT)
    END AS from_ms,
    CASE WHEN regexp_full_match(to_txt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
         AND try_strptime(substr(to_txt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN epoch_ms(try_strptime(substr(to_txt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CAST(rpad(substr(coalesce(regexp_extract(to_txt, '\.(\d+)Z', 1), ''), 1, 3), 3, '0') AS BIGINT)
    END AS to_ms_raw,
    CASE WHEN regexp_full_match(interval_txt, '\d+(ms|s)')
      THEN TRY_CAST(regexp_extract(interval_txt, '^(\d+)', 1) AS BIGINT)
           * CASE WHEN interval_txt LIKE '%ms' THEN 1 ELSE 1000 END
    END AS interval_raw,
    CASE WHEN targets_type = 'ARRAY' THEN coalesce(list_bool_and(list_transform(
           CAST(json_extract(j, '$.targets[*]') AS JSON[]),
           lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.target') = 'VARCHAR', false))), true)
         ELSE false END AS targets_ok
  FROM fields
),
decoded AS (
  SELECT request_id,
    CASE
      WHEN j IS NULL THEN 'bad_json'
      WHEN from_ms IS NULL THEN 'bad_from'
      WHEN interval_raw IS NULL THEN 'bad_interval'
      WHEN NOT targets_ok THEN 'bad_targets'
      WHEN coalesce(max_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'bad_max_points'
    END AS error,
    from_ms, to_ms_raw, interval_raw, j
  FROM times
),
requests AS (
  SELECT request_id,
    CASE WHEN error IS NULL THEN from_ms END AS from_ms,
    CASE WHEN error IS NULL THEN to_ms_raw END AS to_ms,
    CASE WHEN error IS NULL THEN interval_raw END AS interval_ms,
    CASE WHEN error IS NULL THEN CAST(trunc(CAST(j ->> '$.maxDataPoints' AS DOUBLE)) AS BIGINT) END AS max_points,
    CASE WHEN error IS NULL THEN CAST(list_transform(CAST(json_extract(j, '$.targets[*]') AS JSON[]),
         lambda e: e ->> '$.target') AS VARCHAR[]) END AS targets,
    error
  FROM decoded
)
SELECT request_id, from_ms, to_ms, interval_ms, max_points, targets, error FROM requests
