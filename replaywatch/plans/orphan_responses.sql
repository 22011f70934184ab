-- Responses with no request of their key within 60 s before or after.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1)
SELECT key, ts, url, status, topic, "partition", "offset"
FROM recs s
WHERE s.action = 'RESPONSE'
  AND NOT EXISTS (SELECT 1 FROM recs q WHERE q.action = 'REQUEST' AND q.key = s.key
                  AND q.t BETWEEN s.t - 60000 AND s.t + 60000)
