-- Rows in, rows out and values changed per cleaning step, with the correction table as the fix step.
WITH {typed_log}, {cleaned_rows},
best AS (SELECT column_name, wrong_value, arg_min(right_value, fix_id) AS right_value
         FROM value_fixes GROUP BY column_name, wrong_value),
flagged AS (
  SELECT typed.*,
         (a.right_value IS NOT NULL AND a.right_value IS DISTINCT FROM typed.action)
      OR (s.right_value IS NOT NULL AND s.right_value IS DISTINCT FROM typed.source)
      OR (d.right_value IS NOT NULL AND d.right_value IS DISTINCT FROM typed.device_type) AS changed
  FROM typed
  LEFT JOIN best a ON a.column_name = 'action' AND a.wrong_value = typed.action
  LEFT JOIN best s ON s.column_name = 'source' AND s.wrong_value = typed.source
  LEFT JOIN best d ON d.column_name = 'device_type' AND d.wrong_value = typed.device_type),
c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE timestamp IS NOT NULL AND t IS NULL) AS unparsed,
         count(*) FILTER (WHERE t IS NULL AND (SELECT m FROM mid) IS NOT NULL) AS imputed,
         count(*) FILTER (WHERE user_id IS NOT NULL AND action IS NOT NULL AND source IS NOT NULL
                                AND device_type IS NOT NULL) AS complete,
         count(*) FILTER (WHERE user_id IS NOT NULL AND action IS NOT NULL AND source IS NOT NULL
                                AND device_type IS NOT NULL AND changed) AS fixed,
         (SELECT count(*) FROM clean) AS kept
  FROM flagged)
SELECT * FROM (
  SELECT 1 AS step_order, 'parse' AS step, rows AS rows_in, rows AS rows_out, unparsed AS values_changed FROM c
  UNION ALL SELECT 2, 'impute', rows, rows, imputed FROM c
  UNION ALL SELECT 3, 'drop_incomplete', rows, complete, 0 FROM c
  UNION ALL SELECT 4, 'fix_values', complete, complete, fixed FROM c
  UNION ALL SELECT 5, 'remove_outliers', complete, kept, 0 FROM c)
