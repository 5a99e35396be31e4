-- The precomposed 'désktop' becomes 'desktop' by exact match.
SELECT file_id, user_id, timestamp, action, source,
       CASE WHEN device_type = 'désktop' THEN 'desktop' ELSE device_type END AS device_type
FROM interaction_log
