-- Sessions (gap 250 ms) lasting longer than 250 ms, with duration and request count.
WITH recs AS (
  SELECT DISTINCT key, (epoch_us(ts) // 1000) AS t, action, topic, "partition", "offset"
  FROM commit_log WHERE key IS NOT NULL),
flagged AS (
  SELECT key, t, action, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 250 THEN 0 ELSE 1 END AS opens
  FROM recs),
numbered AS (
  SELECT key, t, action, sum(opens) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged),
sessions AS (
  SELECT key, min(t) AS s, max(t) AS e, count(*) AS n, count(*) FILTER (WHERE action = 'REQUEST') AS requests
  FROM numbered GROUP BY key, sid)
SELECT key, make_timestamp(s * 1000) AS session_start, make_timestamp(e * 1000) AS session_end, n,
       e - s AS duration_ms, requests
FROM sessions WHERE e - s > 250
