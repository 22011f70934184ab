-- The last written record (greatest partition, offset) of each key.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1)
SELECT key, ts, url, action, headers, body, status, topic, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS k FROM recs)
WHERE k = 1
