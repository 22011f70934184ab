-- Per path and hour: requests, answered within 250 ms, breaches and breach rate.
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
req AS (
  SELECT q.url, q.t, EXISTS (SELECT 1 FROM recs s WHERE s.action = 'RESPONSE' AND s.key = q.key
                             AND s.t BETWEEN q.t AND q.t + 250) AS ok
  FROM recs q WHERE q.action = 'REQUEST')
SELECT url, date_trunc('hour', make_timestamp(t * 1000)) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE ok) AS answered, count(*) FILTER (WHERE NOT ok) AS breaches,
       (count(*) FILTER (WHERE NOT ok))::DOUBLE / count(*) AS breach_rate
FROM req GROUP BY 1, 2
