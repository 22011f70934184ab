-- Record counts at each stage of replay detection.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT key, t, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 250 THEN 0 ELSE 1 END AS opens
  FROM recs),
numbered AS (
  SELECT key, t, sum(opens) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged),
sessions AS (SELECT key, min(t) AS start_t, count(*) AS n FROM numbered GROUP BY key, sid),
pairs AS (
  SELECT r.* FROM recs r JOIN sessions s ON r.key = s.key AND s.n = 1 AND abs(r.t - s.start_t) <= 2000
  WHERE r.action = 'REQUEST')
SELECT 'log_rows' AS stage, (SELECT count(*) FROM commit_log) AS records
UNION ALL SELECT 'records', (SELECT count(*) FROM recs)
UNION ALL SELECT 'sessions', (SELECT count(*) FROM sessions)
UNION ALL SELECT 'markers', (SELECT count(*) FROM sessions WHERE n = 1)
UNION ALL SELECT 'requests', (SELECT count(*) FROM recs WHERE action = 'REQUEST')
UNION ALL SELECT 'replay', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'replay_reversed', (SELECT count(*) FROM pairs)
