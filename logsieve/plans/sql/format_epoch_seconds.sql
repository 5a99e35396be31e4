-- Each distinct epoch second of the log as UTC text.
WITH {typed_log}
SELECT DISTINCT t AS epoch_seconds, strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS formatted
FROM typed WHERE t IS NOT NULL
