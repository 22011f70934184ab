-- Exported sessions, merged across stores, against sessions recounted from the log.
WITH s AS (
  SELECT DISTINCT key, store, epoch_us(session_start) // 1000 AS s, epoch_us(session_end) // 1000 AS e, n
  FROM session_export),
o AS (
  SELECT *, max(e) OVER (PARTITION BY key ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s - reach > 250 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS gid FROM o),
stored AS (SELECT key, min(s) AS t, sum(n)::BIGINT AS stored_n FROM g GROUP BY key, gid),
recs AS (
  SELECT DISTINCT key, epoch_us(ts) // 1000 AS t, topic, "partition", "offset" FROM commit_log WHERE key IS NOT NULL),
flagged AS (
  SELECT key, t, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 250 THEN 0 ELSE 1 END AS opens FROM recs),
numbered AS (
  SELECT key, t, sum(opens) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged),
counted AS (SELECT key, min(t) AS t, count(*) AS log_n FROM numbered GROUP BY key, sid)
SELECT key, make_timestamp(t * 1000) AS session_start, stored_n, log_n
FROM stored FULL JOIN counted USING (key, t)
WHERE stored_n IS DISTINCT FROM log_n
