-- Records more than 1 s older than the latest earlier-offset record of their partition.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM commit_log)
  WHERE rn = 1),
l AS (
  SELECT *, max(t) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t AS lateness_ms
  FROM recs)
SELECT topic, "partition", "offset", key, ts, lateness_ms FROM l WHERE lateness_ms > 1000
