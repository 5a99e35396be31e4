-- Per raw column: rows, NULLs, blanks, distinct values, unparseable times, longest value.
WITH {typed_log},
cols AS (
  SELECT 'user_id' AS column_name, user_id AS value, NULL::BIGINT AS t FROM typed
  UNION ALL SELECT 'timestamp', timestamp, t FROM typed
  UNION ALL SELECT 'action', action, NULL FROM typed
  UNION ALL SELECT 'source', source, NULL FROM typed
  UNION ALL SELECT 'device_type', device_type, NULL FROM typed)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '\s*')) AS blanks,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN column_name = 'timestamp'
            THEN count(*) FILTER (WHERE value IS NOT NULL AND t IS NULL) END AS unparseable,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM cols GROUP BY column_name
