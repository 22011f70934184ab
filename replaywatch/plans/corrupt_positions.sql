-- Positions of raw records that are not a valid log record (reasons are not compared).
WITH v AS (
  SELECT topic, "partition", "offset", try(decode(value)) AS s FROM raw_records),
ok AS (
  SELECT topic, "partition", "offset" FROM v
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.url') = 'VARCHAR'
    AND json_type(s, '$.action') = 'VARCHAR'
    AND json_extract_string(s, '$.action') IN ('REQUEST', 'RESPONSE')
    AND json_type(s, '$.headers') = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(json_keys(s, '$.headers')) AS k) h
                    WHERE json_type(s, '$.headers') IS DISTINCT FROM 'OBJECT'
                       OR json_type(json_extract(s, '$.headers'), '$."' || replace(h.k, '"', '\"') || '"') <> 'VARCHAR')
    AND coalesce(json_type(s, '$.body'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(s, '$.status'), 'NULL') = 'NULL'
         OR (json_type(s, '$.status') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(s, '$.status') AS INTEGER) IS NOT NULL)))
SELECT DISTINCT topic, "partition", "offset" FROM raw_records
EXCEPT
SELECT topic, "partition", "offset" FROM ok
