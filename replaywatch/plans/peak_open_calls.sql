-- Calls open at the same moment: every start, and every hour's first moment, against all open calls.
WITH calls AS (
  SELECT call_id, prefix, epoch_us(ts) AS s, epoch_us(ts) + latency_ms * 1000 AS e FROM api_calls WHERE latency_ms > 0),
parts AS (
  SELECT call_id, prefix, h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000) AS e
  FROM (SELECT *, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM calls)),
moments AS (
  SELECT a.prefix, a.h, a.s AS moment, count(*) AS open
  FROM (SELECT DISTINCT prefix, h, s FROM parts) a
  JOIN parts b ON b.prefix = a.prefix AND b.h = a.h AND b.s <= a.s AND b.e > a.s
  GROUP BY a.prefix, a.h, a.s),
sizes AS (SELECT prefix, h, count(*) AS calls FROM parts GROUP BY prefix, h)
SELECT prefix, make_timestamp(h * 3600000000) AS hour, calls, open AS peak, make_timestamp(moment) AS peak_at
FROM moments JOIN sizes USING (prefix, h)
QUALIFY row_number() OVER (PARTITION BY prefix, h ORDER BY open DESC, moment) = 1
