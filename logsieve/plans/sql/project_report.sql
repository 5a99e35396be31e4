-- The top-three counts of the uncleaned log in the report's five columns.
WITH counts AS (
  SELECT user_id, action, source, device_type, count(user_id) AS action_count
  FROM interaction_log GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, source, device_type
                               ORDER BY action_count DESC, action ASC NULLS FIRST) AS rank
  FROM counts)
SELECT user_id, source, device_type, action AS top_action, action_count FROM ranked WHERE rank <= 3
