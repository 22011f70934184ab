-- Sessions, markers, replay rows and replayed requests for gaps 50, 100, ..., 1000 ms.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
gaps AS (SELECT g::BIGINT AS gap_ms FROM range(50, 1001, 50) r(g)),
flagged AS (
  SELECT g.gap_ms, r.key, r.t,
         CASE WHEN r.t - lag(r.t) OVER (PARTITION BY g.gap_ms, r.key ORDER BY r.t) <= g.gap_ms THEN 0 ELSE 1 END AS opens
  FROM gaps g, recs r),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY gap_ms, key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged),
sessions AS (SELECT gap_ms, key, min(t) AS s, count(*) AS n FROM numbered GROUP BY gap_ms, key, sid),
pairs AS (
  SELECT m.gap_ms, r.topic, r."partition", r."offset"
  FROM recs r JOIN sessions m ON r.key = m.key AND m.n = 1 AND abs(r.t - m.s) <= 2000
  WHERE r.action = 'REQUEST')
SELECT g.gap_ms,
       (SELECT count(*) FROM sessions s WHERE s.gap_ms = g.gap_ms) AS sessions,
       (SELECT count(*) FROM sessions s WHERE s.gap_ms = g.gap_ms AND s.n = 1) AS markers,
       (SELECT count(*) FROM pairs p WHERE p.gap_ms = g.gap_ms) AS replay_rows,
       (SELECT count(DISTINCT (topic, "partition", "offset")) FROM pairs p WHERE p.gap_ms = g.gap_ms) AS replayed_requests
FROM gaps g
