-- Log records whose action is exactly REQUEST.
SELECT * FROM commit_log WHERE action = 'REQUEST'
