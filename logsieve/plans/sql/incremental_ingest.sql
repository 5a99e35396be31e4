-- Rows of the first delivery (by arrival) of each row-file name, time parsed.
WITH {typed_log},
taken AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS k
    FROM landed_files WHERE layout = 'csv_rows') WHERE k = 1)
SELECT file_id, user_id, ts AS timestamp, action, source, device_type
FROM typed WHERE file_id IN (SELECT file_id FROM taken)
