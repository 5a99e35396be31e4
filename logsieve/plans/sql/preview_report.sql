-- The first 20 rows of the exact report in its fixed order.
WITH {typed_log}, {cleaned_rows},
counts AS (SELECT user_id, source, device_type, action, count(*) AS action_count FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, source, device_type
                                       ORDER BY action_count DESC, action) AS rn FROM counts),
report AS (SELECT user_id, source, device_type, action AS top_action, action_count FROM ranked WHERE rn <= 3),
ordered AS (SELECT CAST(row_number() OVER (ORDER BY user_id, action_count DESC, source, device_type,
                                                    top_action) AS INTEGER) AS position, * FROM report)
SELECT * FROM ordered WHERE position <= 20
