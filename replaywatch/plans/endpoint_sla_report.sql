-- Calls per path and hour: volume, forced failures, slower than 250 ms, unmeasured.
SELECT CASE WHEN url = '' OR regexp_matches(url, '%($|.$|[^0-9A-Fa-f]|.[^0-9A-Fa-f])')
            OR regexp_matches(url, '//\[[^\]]*($|/)') OR regexp_matches(url, '[ "<>\\^`{|}]') THEN NULL
       ELSE nullif(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), '') END AS path,
       date_trunc('hour', ts) AS hour, count(*) AS calls,
       count(*) FILTER (WHERE force_failure) AS failed, count(*) FILTER (WHERE latency_ms > 250) AS slow,
       count(*) FILTER (WHERE latency_ms IS NULL AND NOT force_failure) AS unmeasured
FROM api_calls GROUP BY 1, 2
