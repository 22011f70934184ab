-- Per log partition: rows, distinct/repeated/missing offsets and runs of missing offsets.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM commit_log),
runs AS (
  SELECT topic, "partition",
         count(*) FILTER (WHERE nxt IS NOT NULL AND nxt > "offset" + 1) AS gaps
  FROM (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d)
  GROUP BY ALL),
stats AS (
  SELECT topic, "partition", count(*) AS distinct_offsets, min("offset") AS min_offset, max("offset") AS max_offset
  FROM d GROUP BY ALL),
rows AS (SELECT topic, "partition", count(*) AS rows FROM commit_log GROUP BY ALL)
SELECT topic, "partition", rows, distinct_offsets, rows - distinct_offsets AS repeated, min_offset, max_offset,
       max_offset - min_offset + 1 - distinct_offsets AS missing, gaps
FROM rows JOIN stats USING (topic, "partition") JOIN runs USING (topic, "partition")
