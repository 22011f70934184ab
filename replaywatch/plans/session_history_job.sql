-- Every upsert of a session with the time from which it held and that of the session's next change.
WITH changes AS (SELECT DISTINCT * FROM session_changes),
timed AS (
  SELECT *, max(emitted_at) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS valid_from FROM changes),
followed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY key, session_start, session_end ORDER BY seq) AS valid_to FROM timed)
SELECT key, seq, session_start, session_end, n, valid_from, valid_to FROM followed WHERE op = 'upsert'
