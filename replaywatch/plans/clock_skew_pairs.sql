-- Responses with no request in [t - 60 s, t] but one in (t, t + 1 s].
WITH recs AS (
  SELECT * EXCLUDE (rn), epoch_us(ts) // 1000 AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
later AS (
  SELECT s.key, s.t, s.topic, s."partition", s."offset",
         (SELECT min(q.t) FROM recs q WHERE q.action = 'REQUEST' AND q.key = s.key
            AND q.t > s.t AND q.t <= s.t + 1000) AS qt
  FROM recs s
  WHERE s.action = 'RESPONSE'
    AND NOT EXISTS (SELECT 1 FROM recs q WHERE q.action = 'REQUEST' AND q.key = s.key
                    AND q.t BETWEEN s.t - 60000 AND s.t))
SELECT key, make_timestamp(t * 1000) AS response_ts, make_timestamp(qt * 1000) AS request_ts,
       qt - t AS skew_ms, topic, "partition", "offset"
FROM later WHERE qt IS NOT NULL
