-- Sessions whose last change by seq is an upsert.
WITH c AS (SELECT DISTINCT key, seq, op, session_start, session_end, n FROM session_changes),
l AS (SELECT *, row_number() OVER (PARTITION BY key, session_start, session_end ORDER BY seq DESC) AS k FROM c)
SELECT key, session_start, session_end, n FROM l WHERE k = 1 AND op = 'upsert'
