-- Values of action, source and device type that are not allowed, with a suggestion.
WITH cols AS (
  SELECT 'action' AS column_name, action AS value FROM interaction_log
  UNION ALL SELECT 'source', source FROM interaction_log
  UNION ALL SELECT 'device_type', device_type FROM interaction_log),
best AS (SELECT column_name, wrong_value, arg_min(right_value, fix_id) AS right_value
         FROM value_fixes GROUP BY column_name, wrong_value)
SELECT c.column_name, c.value, count(*) AS rows, any_value(b.right_value) AS suggested
FROM cols c LEFT JOIN best b ON b.column_name = c.column_name AND b.wrong_value = c.value
WHERE c.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM allowed_values a WHERE a.column_name = c.column_name AND a.value = c.value)
GROUP BY c.column_name, c.value
