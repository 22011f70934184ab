-- Replay rows for every date, with the request's UTC date.
WITH recs AS (
  SELECT * EXCLUDE (rn), (epoch_us(ts) // 1000) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT key, t, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 250 THEN 0 ELSE 1 END AS opens
  FROM recs),
numbered AS (
  SELECT key, t, sum(opens) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged),
sessions AS (
  SELECT key, min(t) AS start_t, count(*) AS n FROM numbered GROUP BY key, sid)
SELECT CAST(r.ts AS DATE) AS replay_date, r.key, r.ts, r.url, r.action, r.headers, r.body, r.status, r.topic, r."partition", r."offset"
FROM recs r JOIN sessions s ON r.key = s.key AND s.n = 1 AND abs(r.t - s.start_t) <= 2000
WHERE r.action = 'REQUEST'
