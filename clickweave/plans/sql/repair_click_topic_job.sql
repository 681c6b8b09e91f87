WITH records AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType,
         "offset" * 1024 + "partition" AS seq
  FROM click_topic
  WHERE topic = 'ClickStream'
),
texts AS (
  SELECT *, try(decode(value)) AS txt FROM records
),
objects AS (
  SELECT seq, try(decode(key)) AS key_text,
         CASE WHEN timestampType = 0 THEN epoch_ms("timestamp") END AS record_ms, txt AS j
  FROM texts
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
),
fields AS (
  SELECT seq, key_text, record_ms, json_type(j, '$.ts_ms') AS ts_type, j ->> '$.ts_ms' AS ts_text,
         CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN j ->> '$.user_id' END AS user_text,
         CASE WHEN json_type(j, '$.kind') = 'VARCHAR' THEN j ->> '$.kind' END AS kind_text,
         CASE WHEN json_type(j, '$.elem') = 'VARCHAR' THEN j ->> '$.elem' END AS elem_text
  FROM objects
),
trimmed AS (
  SELECT *,
    regexp_replace(user_text, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS user_plain,
    lower(regexp_replace(kind_text, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind_plain,
    lower(regexp_replace(elem_text, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS elem_plain
  FROM fields
),
mended AS (
  SELECT *,
    CASE WHEN regexp_full_match(user_plain, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(user_plain)
         WHEN regexp_full_match(key_text, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(key_text) END AS user_id,
    CASE WHEN kind_plain IN ('login', 'logout', 'button') THEN kind_plain END AS kind,
    CASE WHEN kind_plain <> 'button' THEN NULL WHEN elem_plain = 'addcredit' THEN 'AddCredit' WHEN elem_plain = 'requestcard' THEN 'RequestCard' END AS elem,
    coalesce(CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+')) THEN TRY_CAST(ts_text AS BIGINT) END, record_ms) AS ts_ms
  FROM trimmed
)
SELECT seq, user_id, kind, elem, ts_ms,
       NOT EXISTS (SELECT 1 FROM ({{ingest_click_topic}}) AS valid WHERE valid.seq = mended.seq) AS repaired
FROM mended
WHERE user_id IS NOT NULL AND kind IS NOT NULL AND (kind <> 'button' OR elem IS NOT NULL) AND ts_ms IS NOT NULL
