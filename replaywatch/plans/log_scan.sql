-- The log as stored.
SELECT * FROM commit_log
