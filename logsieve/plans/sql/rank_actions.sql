-- Every action count numbered within its user, source and device.
WITH counts AS (
  SELECT user_id, action, source, device_type, count(user_id) AS action_count
  FROM interaction_log GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id, source, device_type
                                  ORDER BY action_count DESC, action ASC NULLS FIRST) AS INTEGER) AS rank
FROM counts
