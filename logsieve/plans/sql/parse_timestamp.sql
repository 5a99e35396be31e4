-- Each distinct non-null time text and its lenient parse.
WITH {typed_log}
SELECT DISTINCT timestamp AS timestamp_text, ts AS parsed FROM typed WHERE timestamp IS NOT NULL
