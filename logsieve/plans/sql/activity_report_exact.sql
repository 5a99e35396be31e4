-- Each user's top three actions per source and device type over the
-- exactly cleaned log; ties broken by action in code-point order.
WITH {typed_log}, {cleaned_rows},
counts AS (
  SELECT user_id, source, device_type, action, count(user_id) AS action_count
  FROM clean GROUP BY user_id, source, device_type, action),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, source, device_type
                               ORDER BY action_count DESC, action COLLATE "C") AS rn
  FROM counts)
SELECT user_id, source, device_type, action AS top_action, action_count FROM ranked WHERE rn <= 3
