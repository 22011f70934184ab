-- Keys whose records form two or more bursts separated by more than 60 s.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT key, t, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 60000 THEN 0 ELSE 1 END AS opens
  FROM recs)
SELECT key, count(*) AS records, sum(opens) AS bursts, make_timestamp(min(t) * 1000) AS first_ts,
       make_timestamp(max(t) * 1000) AS last_ts
FROM flagged GROUP BY key HAVING sum(opens) >= 2
