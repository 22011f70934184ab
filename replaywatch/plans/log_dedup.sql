-- One row per log position with its UTC date.
SELECT CAST(ts AS DATE) AS log_date, key, ts, url, action, headers, body, status, topic, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM commit_log)
WHERE rn = 1
