-- The ten keys with the most records, ties by key, with their share of keyed records.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
c AS (SELECT key, count(*) AS records FROM recs GROUP BY key)
SELECT (row_number() OVER (ORDER BY records DESC, key))::INTEGER AS rank, key, records,
       records::DOUBLE / (SELECT sum(records) FROM c) AS share
FROM c ORDER BY records DESC, key LIMIT 10
