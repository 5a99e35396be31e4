-- Every value correction of the fix table applied once, lowest fix_id winning.
WITH best AS (
  SELECT column_name, wrong_value, arg_min(right_value, fix_id) AS right_value
  FROM value_fixes GROUP BY column_name, wrong_value)
SELECT l.file_id, l.user_id, l.timestamp,
       coalesce(a.right_value, l.action) AS action,
       coalesce(s.right_value, l.source) AS source,
       coalesce(d.right_value, l.device_type) AS device_type
FROM interaction_log l
LEFT JOIN best a ON a.column_name = 'action' AND a.wrong_value = l.action
LEFT JOIN best s ON s.column_name = 'source' AND s.wrong_value = l.source
LEFT JOIN best d ON d.column_name = 'device_type' AND d.wrong_value = l.device_type
