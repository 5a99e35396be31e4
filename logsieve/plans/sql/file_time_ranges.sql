-- Per row delivery: rows, timed rows, event-time range and arrival lag in whole seconds.
WITH {typed_log},
per_file AS (SELECT file_id, count(*) AS rows, count(ts) AS timed_rows, min(ts) AS min_event,
                    max(ts) AS max_event FROM typed GROUP BY file_id)
SELECT f.file_id, timezone('UTC', f.received_at) AS received_at, coalesce(p.rows, 0) AS rows,
       coalesce(p.timed_rows, 0) AS timed_rows, p.min_event, p.max_event,
       CAST(trunc((epoch_us(f.received_at) - epoch_us(p.max_event)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM landed_files f LEFT JOIN per_file p USING (file_id)
WHERE f.layout = 'csv_rows'
