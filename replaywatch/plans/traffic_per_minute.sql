-- Records per one-minute window (UTC) and action; null keys count.
SELECT date_trunc('minute', ts) AS window_start, action, count(*) AS records
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM commit_log)
WHERE rn = 1
GROUP BY 1, 2
