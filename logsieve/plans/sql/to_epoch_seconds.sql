-- Each distinct parseable time text and its whole epoch seconds.
WITH {typed_log}
SELECT DISTINCT timestamp AS timestamp_text, t AS epoch_seconds FROM typed WHERE t IS NOT NULL
