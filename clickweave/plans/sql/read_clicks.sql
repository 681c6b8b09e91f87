WITH records AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType,
         "offset" * 1024 + "partition" AS seq
  FROM click_topic
  WHERE topic = 'ClickStream'
)
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, seq FROM records
