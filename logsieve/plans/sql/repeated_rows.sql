-- Exact repeated rows per delivered file.
SELECT file_id, count(*) AS rows, count(DISTINCT (user_id, timestamp, action, source, device_type)) AS distinct_rows,
       count(*) - count(DISTINCT (user_id, timestamp, action, source, device_type)) AS repeated
FROM interaction_log GROUP BY file_id
