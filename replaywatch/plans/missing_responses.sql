-- One-record sessions (gap 250 ms): the marker stream.
WITH recs AS (
  SELECT DISTINCT key, (epoch_us(ts) // 1000) AS t, topic, "partition", "offset"
  FROM commit_log WHERE key IS NOT NULL),
flagged AS (
  SELECT key, t, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 250 THEN 0 ELSE 1 END AS opens
  FROM recs),
numbered AS (
  SELECT key, t, sum(opens) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged)
SELECT key, make_timestamp(min(t) * 1000) AS marker_ts, count(*) AS n
FROM numbered GROUP BY key, sid HAVING count(*) = 1
