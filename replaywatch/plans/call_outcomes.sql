-- Each request as answered (within 250 ms), slow or unanswered, and whether it is replayed.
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
    ON c.topic = q.topic AND c."partition" = q."partition" AND c."offset" = q."offset" AND c.k = 1),
flagged AS (
  SELECT key, t, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 250 THEN 0 ELSE 1 END AS opens
  FROM recs),
numbered AS (
  SELECT key, t, sum(opens) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged),
markers AS (SELECT key, min(t) AS mt FROM numbered GROUP BY key, sid HAVING count(*) = 1),
pairs AS (
  SELECT r.* FROM recs r JOIN markers m ON r.key = m.key AND abs(r.t - m.mt) <= 2000
  WHERE r.action = 'REQUEST')
SELECT key, topic, "partition", "offset",
       CASE WHEN latency_ms IS NULL THEN 'unanswered' WHEN latency_ms <= 250 THEN 'answered' ELSE 'slow' END AS outcome,
       EXISTS (SELECT 1 FROM pairs p WHERE p.topic = lat.topic AND p."partition" = lat."partition"
               AND p."offset" = lat."offset") AS replayed
FROM lat
