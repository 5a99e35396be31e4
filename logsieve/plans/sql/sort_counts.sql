-- All action counts with their position in user-then-count order.
WITH counts AS (
  SELECT user_id, action, source, device_type, count(user_id) AS action_count
  FROM interaction_log GROUP BY ALL)
SELECT row_number() OVER (ORDER BY user_id ASC NULLS FIRST, action_count DESC, action ASC NULLS FIRST,
                                   source ASC NULLS FIRST, device_type ASC NULLS FIRST) AS position,
       user_id, action, source, device_type, action_count
FROM counts
