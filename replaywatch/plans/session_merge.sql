-- Sessions of several stores merged: intervals of a key within 250 ms of each other connect.
WITH s AS (
  SELECT DISTINCT key, store, epoch_us(session_start) // 1000 AS s, epoch_us(session_end) // 1000 AS e, n
  FROM session_store),
o AS (
  SELECT *, max(e) OVER (PARTITION BY key ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s - reach > 250 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS gid
  FROM o)
SELECT key, make_timestamp(min(s) * 1000) AS session_start, make_timestamp(max(e) * 1000) AS session_end,
       sum(n)::BIGINT AS n, count(DISTINCT store) AS stores
FROM g GROUP BY key, gid
