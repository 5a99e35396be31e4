-- The exactly cleaned log with the time as a timestamp.
WITH {typed_log}, {cleaned_rows}
SELECT user_id, make_timestamp(ct * 1000000) AS timestamp, action, source, device_type FROM clean
