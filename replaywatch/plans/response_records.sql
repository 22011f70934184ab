-- The response record of every answered call with a usable path.
WITH c AS (
  SELECT *, 'ID_' || prefix || '_' || seq AS key,
         CASE WHEN url = '' OR regexp_matches(url, '%($|.$|[^0-9A-Fa-f]|.[^0-9A-Fa-f])')
            OR regexp_matches(url, '//\[[^\]]*($|/)') OR regexp_matches(url, '[ "<>\\^`{|}]') THEN NULL
       ELSE nullif(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), '') END AS path
  FROM api_calls)
SELECT key, ts + to_milliseconds(latency_ms) AS ts, path AS url, 'RESPONSE' AS action, MAP {}::MAP(VARCHAR, VARCHAR) AS headers,
       '{"key":"' || key || '"}' AS body, 200 AS status
FROM c WHERE path IS NOT NULL AND NOT force_failure AND latency_ms IS NOT NULL
