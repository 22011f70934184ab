-- Unanswered requests in the order they fall due, each sent once the one before has had its 250 ms.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *, epoch_us(ts) // 1000 AS t FROM commit_log WHERE key IS NOT NULL),
late AS (
  SELECT *, t + 250 AS due, row_number() OVER (ORDER BY t, topic, "partition", "offset") AS place
  FROM recs q WHERE action = 'REQUEST' AND NOT EXISTS (
    SELECT 1 FROM recs s WHERE s.action = 'RESPONSE' AND s.key = q.key AND s.t BETWEEN q.t AND q.t + 250)),
sent AS (
  SELECT *, 250 * place + max(due - 250 * place) OVER (ORDER BY place ROWS UNBOUNDED PRECEDING) AS send FROM late)
SELECT place AS "position", topic, "partition", "offset", key, url, body, make_timestamp(due * 1000) AS due_at,
       make_timestamp(send * 1000) AS send_at, send - due AS wait_ms
FROM sent
