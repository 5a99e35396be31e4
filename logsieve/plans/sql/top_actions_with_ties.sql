-- Top three actions per group of the cleaned log, keeping ties at the cut.
WITH {typed_log}, {cleaned_rows},
counts AS (SELECT user_id, source, device_type, action, count(*) AS action_count FROM clean GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY user_id, source, device_type
                                      ORDER BY action_count DESC) AS INTEGER) AS rank FROM counts)
SELECT user_id, source, device_type, action AS top_action, action_count, rank FROM ranked WHERE rank <= 3
