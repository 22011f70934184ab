-- Each request with the first response of its key at or after it within 60 s.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
req AS (SELECT * FROM recs WHERE action = 'REQUEST'),
resp AS (SELECT * FROM recs WHERE action = 'RESPONSE'),
cand AS (
  SELECT q.topic, q."partition", q."offset", s.t AS rt, s.status,
         row_number() OVER (PARTITION BY q.topic, q."partition", q."offset"
                            ORDER BY s.t, s."partition", s."offset") AS k
  FROM req q JOIN resp s ON q.key = s.key AND s.t BETWEEN q.t AND q.t + 60000),
lat AS (
  SELECT q.*, c.rt, c.rt - q.t AS latency_ms, c.status AS response_status
  FROM req q LEFT JOIN cand c
    ON c.topic = q.topic AND c."partition" = q."partition" AND c."offset" = q."offset" AND c.k = 1)
SELECT key, ts, url, topic, "partition", "offset", make_timestamp(rt * 1000) AS response_ts,
       latency_ms, response_status
FROM lat
