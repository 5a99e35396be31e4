-- Rows inside the Tukey fences of all parsed times.
WITH {typed_log},
quart AS (SELECT percentile_disc(0.25) WITHIN GROUP (ORDER BY t) AS q1,
                 percentile_disc(0.75) WITHIN GROUP (ORDER BY t) AS q3 FROM typed)
SELECT file_id, user_id, timestamp, action, source, device_type FROM typed, quart
WHERE t BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
