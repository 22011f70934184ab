-- Log records made from the recorded calls: a request per usable call, a response per answered one.
WITH c AS (
  SELECT *, 'ID_' || prefix || '_' || seq AS key,
         CASE WHEN url = '' OR regexp_matches(url, '%($|.$|[^0-9A-Fa-f]|.[^0-9A-Fa-f])')
            OR regexp_matches(url, '//\[[^\]]*($|/)') OR regexp_matches(url, '[ "<>\\^`{|}]') THEN NULL
       ELSE nullif(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), '') END AS path
  FROM api_calls)
SELECT key, ts, path AS url, 'REQUEST' AS action, MAP {}::MAP(VARCHAR, VARCHAR) AS headers, body,
       NULL::INTEGER AS status
FROM c WHERE path IS NOT NULL
UNION ALL
SELECT key, ts + to_milliseconds(latency_ms), path, 'RESPONSE', MAP {}::MAP(VARCHAR, VARCHAR),
       '{"key":"' || key || '"}', 200
FROM c WHERE path IS NOT NULL AND NOT force_failure AND latency_ms IS NOT NULL
