-- Calls of the log: records of a key at most 60 s apart, with the first request and its answer.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, epoch_us(ts) // 1000 AS t, topic, "partition" AS p, "offset" AS o,
         action, url, body, status
  FROM commit_log WHERE key IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 60000 THEN 0 ELSE 1 END AS opens FROM recs),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS call FROM flagged),
first AS (
  SELECT * FROM numbered WHERE action = 'REQUEST'
  QUALIFY row_number() OVER (PARTITION BY key, call ORDER BY t, topic, p, o) = 1),
last AS (
  SELECT * FROM numbered WHERE action = 'RESPONSE'
  QUALIFY row_number() OVER (PARTITION BY key, call ORDER BY t DESC, topic DESC, p DESC, o DESC) = 1),
answer AS (
  SELECT f.key, f.call, min(n.t) - any_value(f.t) AS latency_ms
  FROM first f JOIN numbered n ON n.key = f.key AND n.call = f.call AND n.action = 'RESPONSE' AND n.t >= f.t
  GROUP BY f.key, f.call),
calls AS (
  SELECT key, call, min(t) AS s, max(t) AS e, count(*) FILTER (action = 'REQUEST') AS requests,
         count(*) FILTER (action = 'RESPONSE') AS responses
  FROM numbered GROUP BY key, call)
SELECT make_timestamp(s * 1000)::DATE AS call_date, c.key, make_timestamp(s * 1000) AS started_at,
       make_timestamp(e * 1000) AS ended_at, requests, responses, f.url, f.body, a.latency_ms, l.status
FROM calls c LEFT JOIN first f ON f.key = c.key AND f.call = c.call LEFT JOIN last l ON l.key = c.key AND l.call = c.call
LEFT JOIN answer a ON a.key = c.key AND a.call = c.call
