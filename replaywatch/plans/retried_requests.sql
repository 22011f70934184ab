-- Requests with another request of their key in [t - 2 s, t]: the latest such time.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
req AS (SELECT * FROM recs WHERE action = 'REQUEST'),
prev AS (
  SELECT q.key, q.ts, q.t, q.topic, q."partition", q."offset",
         (SELECT max(p.t) FROM req p WHERE p.key = q.key AND p.t BETWEEN q.t - 2000 AND q.t
            AND NOT (p.topic = q.topic AND p."partition" = q."partition" AND p."offset" = q."offset")) AS pt
  FROM req q)
SELECT key, ts, topic, "partition", "offset", make_timestamp(pt * 1000) AS previous_ts, t - pt AS gap_ms
FROM prev WHERE pt IS NOT NULL
