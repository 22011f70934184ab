-- Each call's request path; null when the URL cannot be parsed or its path is empty.
SELECT call_id, url,
       CASE WHEN url = '' OR regexp_matches(url, '%($|.$|[^0-9A-Fa-f]|.[^0-9A-Fa-f])')
            OR regexp_matches(url, '//\[[^\]]*($|/)') OR regexp_matches(url, '[ "<>\\^`{|}]') THEN NULL
       ELSE nullif(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), '') END AS path
FROM api_calls
