-- Rows the exact cleaning drops, with the reason.
WITH {typed_log}, {cleaned_rows}
SELECT file_id, user_id, timestamp, action, source, device_type,
       CASE WHEN user_id IS NULL OR action IS NULL OR source IS NULL OR device_type IS NULL
            THEN 'incomplete' ELSE 'outlier' END AS reason,
       t IS NULL AS time_imputed
FROM typed, mid, fences
WHERE user_id IS NULL OR action IS NULL OR source IS NULL OR device_type IS NULL
   OR coalesce(t, m) IS NULL OR NOT (coalesce(t, m) BETWEEN low AND high)
