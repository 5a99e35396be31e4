-- Counts of complete rows over the taken deliveries, with the last delivery that changed each.
WITH taken AS (
  SELECT file_id, received_at FROM (
    SELECT file_id, received_at,
           row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS k
    FROM landed_files WHERE layout = 'csv_rows') WHERE k = 1)
SELECT l.user_id, l.action, l.source, l.device_type, count(*) AS action_count,
       arg_max(l.file_id, (t.received_at, l.file_id)) AS last_file_id
FROM interaction_log l JOIN taken t USING (file_id)
WHERE l.user_id IS NOT NULL AND l.action IS NOT NULL AND l.source IS NOT NULL AND l.device_type IS NOT NULL
GROUP BY l.user_id, l.action, l.source, l.device_type
