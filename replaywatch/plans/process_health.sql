-- Per serving process and hour: requests, responses and replay rows.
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
markers AS (SELECT key, min(t) AS mt FROM numbered GROUP BY key, sid HAVING count(*) = 1),
pairs AS (
  SELECT r.* FROM recs r JOIN markers m ON r.key = m.key AND abs(r.t - m.mt) <= 2000
  WHERE r.action = 'REQUEST'),
pre AS (
  SELECT *, regexp_extract(key, '^ID_(.*)_[0-9]+$', 1) AS prefix FROM recs
  WHERE regexp_matches(key, '^ID_(.*)_[0-9]+$')),
c AS (
  SELECT prefix, date_trunc('hour', make_timestamp(t * 1000)) AS hour,
         count(*) FILTER (WHERE action = 'REQUEST') AS requests,
         count(*) FILTER (WHERE action = 'RESPONSE') AS responses
  FROM pre GROUP BY 1, 2),
r AS (
  SELECT regexp_extract(key, '^ID_(.*)_[0-9]+$', 1) AS prefix, date_trunc('hour', make_timestamp(t * 1000)) AS hour,
         count(*) AS replay_rows
  FROM pairs WHERE regexp_matches(key, '^ID_(.*)_[0-9]+$') GROUP BY 1, 2)
SELECT c.prefix, c.hour, requests, responses, coalesce(replay_rows, 0) AS replay_rows
FROM c LEFT JOIN r USING (prefix, hour)
