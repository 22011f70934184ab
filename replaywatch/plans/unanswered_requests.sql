-- Requests with no response of their key in [request time, request time + 250 ms].
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
req AS (SELECT * FROM recs WHERE action = 'REQUEST')
SELECT key, ts, url, action, headers, body, status, topic, "partition", "offset"
FROM req q
WHERE NOT EXISTS (SELECT 1 FROM recs s WHERE s.action = 'RESPONSE' AND s.key = q.key
                  AND s.t BETWEEN q.t AND q.t + 250)
