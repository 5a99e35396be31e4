-- The three most frequent actions per source and device across all users.
WITH {typed_log}, {cleaned_rows},
counts AS (SELECT source, device_type, action, count(*) AS action_count FROM clean GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY source, device_type
                                            ORDER BY action_count DESC, action) AS INTEGER) AS rank
           FROM counts)
SELECT source, device_type, action AS top_action, action_count, rank FROM ranked WHERE rank <= 3
