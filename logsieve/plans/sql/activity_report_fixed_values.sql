-- The exact report with every value correction of the fix table applied while cleaning.
WITH {typed_log},
best AS (SELECT column_name, wrong_value, arg_min(right_value, fix_id) AS right_value
         FROM value_fixes GROUP BY column_name, wrong_value),
mid AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY t) AS m FROM typed),
complete AS (
  SELECT typed.*, coalesce(t, m) AS ct FROM typed, mid
  WHERE user_id IS NOT NULL AND action IS NOT NULL AND source IS NOT NULL
    AND device_type IS NOT NULL AND coalesce(t, m) IS NOT NULL),
quart AS (SELECT percentile_disc(0.25) WITHIN GROUP (ORDER BY ct) AS q1,
                 percentile_disc(0.75) WITHIN GROUP (ORDER BY ct) AS q3 FROM complete),
clean AS (
  SELECT c.user_id, coalesce(a.right_value, c.action) AS action,
         coalesce(s.right_value, c.source) AS source, coalesce(d.right_value, c.device_type) AS device_type
  FROM complete c CROSS JOIN quart
  LEFT JOIN best a ON a.column_name = 'action' AND a.wrong_value = c.action
  LEFT JOIN best s ON s.column_name = 'source' AND s.wrong_value = c.source
  LEFT JOIN best d ON d.column_name = 'device_type' AND d.wrong_value = c.device_type
  WHERE ct BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
counts AS (SELECT user_id, source, device_type, action, count(*) AS action_count FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, source, device_type
                                       ORDER BY action_count DESC, action) AS rn FROM counts)
SELECT user_id, source, device_type, action AS top_action, action_count FROM ranked WHERE rn <= 3
