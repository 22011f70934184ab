-- Keys found in two or more log partitions.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1)
SELECT key, count(DISTINCT (topic, "partition")) AS partitions, count(*) AS records
FROM recs GROUP BY key HAVING count(DISTINCT (topic, "partition")) >= 2
