-- Each record with its time truncated to milliseconds.
SELECT *, make_timestamp((epoch_us(ts) // 1000) * 1000) AS record_time FROM commit_log
