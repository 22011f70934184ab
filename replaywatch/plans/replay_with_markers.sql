-- Each replay pair with its marker's time, action and position, and whether the marker is the request.
WITH recs AS (
  SELECT * EXCLUDE (rn), (epoch_us(ts) // 1000) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn
        FROM commit_log WHERE key IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 250 THEN 0 ELSE 1 END AS opens
  FROM recs),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged),
sessions AS (
  SELECT key, min(t) AS mt, count(*) AS n, min(action) AS action, min(topic) AS topic,
         min("partition") AS p, min("offset") AS o
  FROM numbered GROUP BY key, sid)
SELECT r.key, r.ts, r.topic, r."partition", r."offset", make_timestamp(s.mt * 1000) AS marker_ts,
       s.action AS marker_action, s.p AS marker_partition, s.o AS marker_offset,
       (s.topic = r.topic AND s.p = r."partition" AND s.o = r."offset") AS self
FROM recs r JOIN sessions s ON r.key = s.key AND s.n = 1 AND abs(r.t - s.mt) <= 2000
WHERE r.action = 'REQUEST'
