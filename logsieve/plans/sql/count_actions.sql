-- Rows per (user, action, source, device) of the uncleaned log, counting users.
SELECT user_id, action, source, device_type, count(user_id) AS action_count
FROM interaction_log GROUP BY ALL
