-- Rows in, rows out and values changed per cleaning step.
WITH {typed_log}, {cleaned_rows},
c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE timestamp IS NOT NULL AND t IS NULL) AS unparsed,
         count(*) FILTER (WHERE t IS NULL AND (SELECT m FROM mid) IS NOT NULL) AS imputed,
         count(*) FILTER (WHERE user_id IS NOT NULL AND action IS NOT NULL AND source IS NOT NULL
                                AND device_type IS NOT NULL) AS complete,
         count(*) FILTER (WHERE user_id IS NOT NULL AND action IS NOT NULL AND source IS NOT NULL
                                AND device_type = 'désktop') AS fixed,
         (SELECT count(*) FROM clean) AS kept
  FROM typed)
SELECT * FROM (
  SELECT 1 AS step_order, 'parse' AS step, rows AS rows_in, rows AS rows_out, unparsed AS values_changed FROM c
  UNION ALL SELECT 2, 'impute', rows, rows, imputed FROM c
  UNION ALL SELECT 3, 'drop_incomplete', rows, complete, 0 FROM c
  UNION ALL SELECT 4, 'fix_values', complete, complete, fixed FROM c
  UNION ALL SELECT 5, 'remove_outliers', complete, kept, 0 FROM c)
