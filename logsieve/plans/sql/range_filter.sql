-- Rows whose whole-second time lies in 2026-03-02 00:00:00 .. 2026-03-29 23:59:59 UTC.
WITH {typed_log}
SELECT file_id, user_id, timestamp, action, source, device_type FROM typed
WHERE t BETWEEN 1772409600 AND 1774828799
