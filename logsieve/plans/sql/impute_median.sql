-- Times as epoch seconds, missing ones set to the exact median of all parsed times.
WITH {typed_log}, mid AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY t) AS m FROM typed)
SELECT file_id, user_id, coalesce(t, m) AS timestamp, action, source, device_type FROM typed, mid
