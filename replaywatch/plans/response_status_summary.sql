-- Responses per path and status.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM commit_log)
  WHERE rn = 1)
SELECT url, status, count(*) AS responses FROM recs WHERE action = 'RESPONSE' GROUP BY url, status
