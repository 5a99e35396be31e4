-- Count and keep the top three actions of the log taken as cleaned.
WITH counts AS (
  SELECT user_id, action, source, device_type, count(user_id) AS action_count
  FROM interaction_log GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, source, device_type
                                    ORDER BY action_count DESC, action ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts)
SELECT * FROM ranked WHERE rank <= 3
