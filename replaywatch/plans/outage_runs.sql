-- Runs of successive requests of a process without an answer within 250 ms.
WITH recs AS (
  SELECT DISTINCT key, epoch_us(ts) // 1000 AS t, action, topic, "partition" AS p, "offset" AS o
  FROM commit_log WHERE regexp_full_match(key, 'ID_[A-Za-z]{2}_[0-9]+')),
req AS (
  SELECT key[4:5] AS prefix, t, topic, p, o, EXISTS (
    SELECT 1 FROM recs s WHERE s.action = 'RESPONSE' AND s.key = q.key AND s.t BETWEEN q.t AND q.t + 250) AS answered
  FROM recs q WHERE action = 'REQUEST'),
placed AS (
  SELECT *, row_number() OVER w AS place, lead(t) OVER w AS next_t,
         row_number() OVER w - row_number() OVER (PARTITION BY prefix, answered ORDER BY t, topic, p, o) AS run
  FROM req WINDOW w AS (PARTITION BY prefix ORDER BY t, topic, p, o))
SELECT prefix, make_timestamp(min(t) * 1000) AS first_ts, make_timestamp(max(t) * 1000) AS last_ts, count(*) AS requests,
       make_timestamp(NULLIF(arg_max(COALESCE(next_t, -1), place), -1) * 1000) AS recovered_ts,
       arg_min(topic, place) AS topic, arg_min(p, place) AS "partition", arg_min(o, place) AS "offset"
FROM placed WHERE NOT answered GROUP BY prefix, run HAVING count(*) > 1
