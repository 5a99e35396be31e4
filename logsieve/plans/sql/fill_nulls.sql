-- Missing device types become 'unknown'; nothing else changes.
SELECT file_id, user_id, timestamp, action, source, coalesce(device_type, 'unknown') AS device_type
FROM interaction_log
