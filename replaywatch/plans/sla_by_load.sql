-- Requests by the other calls of their process that were open at their time.
WITH recs AS (
  SELECT DISTINCT key, epoch_us(ts) // 1000 AS t, action, topic, "partition" AS p, "offset" AS o
  FROM commit_log WHERE regexp_full_match(key, 'ID_[A-Za-z]{2}_[0-9]+')),
req AS (
  SELECT key[4:5] AS prefix, t, topic, p, o, (
    SELECT min(s.t) FROM recs s WHERE s.action = 'RESPONSE' AND s.key = q.key AND s.t BETWEEN q.t AND q.t + 60000) AS answer
  FROM recs q WHERE action = 'REQUEST'),
loads AS (
  SELECT any_value(a.t) AS t, any_value(a.answer) AS answer,
         count(b.t) FILTER ((b.topic, b.p, b.o) <> (a.topic, a.p, a.o)) AS load
  FROM req a LEFT JOIN req b ON b.prefix = a.prefix AND b.t <= a.t AND b.answer > a.t
  GROUP BY a.topic, a.p, a.o)
SELECT load, count(*) AS requests, count(*) FILTER (answer IS NULL OR answer > t + 250) AS late,
       avg(answer - t) AS mean_latency_ms
FROM loads GROUP BY load
