-- Runs of each process: from one request with counter 1 to just before the next.
WITH req AS (
  SELECT DISTINCT key, epoch_us(ts) // 1000 AS t FROM commit_log
  WHERE action = 'REQUEST' AND regexp_full_match(key, 'ID_[A-Za-z]{2}_[1-9][0-9]{0,9}')),
calls AS (
  SELECT key[4:5] AS prefix, key[7:]::BIGINT AS counter, t
  FROM (SELECT *, lag(t) OVER (PARTITION BY key ORDER BY t) AS before FROM req)
  WHERE (before IS NULL OR t - before > 2000) AND key[7:]::BIGINT <= 2147483647),
numbered AS (
  SELECT *, max(CASE WHEN counter = 1 THEN t END) OVER (PARTITION BY prefix ORDER BY t RANGE UNBOUNDED PRECEDING) AS run
  FROM calls)
SELECT prefix, make_timestamp(min(t) * 1000) AS run_start, make_timestamp(max(t) * 1000) AS run_end,
       run IS NOT NULL AS start_seen, count(DISTINCT counter) AS calls,
       max(counter) - min(counter) + 1 - count(DISTINCT counter) AS lost_calls
FROM numbered GROUP BY prefix, run
