-- Daily action counts per user, source and device of the cleaned log.
WITH {typed_log}, {cleaned_rows}
SELECT CAST(make_timestamp(ct * 1000000) AS DATE) AS day, user_id, source, device_type, action,
       count(*) AS action_count
FROM clean GROUP BY ALL
