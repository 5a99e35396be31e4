-- The exactly cleaned log, time as 'yyyy-MM-dd HH:mm:ss' text in UTC.
WITH {typed_log}, {cleaned_rows}
SELECT user_id, strftime(make_timestamp(ct * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp,
       action, source, device_type
FROM clean
