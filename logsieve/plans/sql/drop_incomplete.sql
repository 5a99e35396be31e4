-- Rows with no NULL in any column.
SELECT * FROM interaction_log
WHERE file_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
  AND action IS NOT NULL AND source IS NOT NULL AND device_type IS NOT NULL
