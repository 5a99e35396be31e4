-- Top three actions per user, source and device in every UTC hour, day, week and month.
WITH {typed_log}, {cleaned_rows},
stamped AS (SELECT *, make_timestamp(ct * 1000000) AS cts FROM clean),
periods AS (
  SELECT 'hour' AS period, date_trunc('hour', cts) AS period_start, * FROM stamped
  UNION ALL SELECT 'day', date_trunc('day', cts), * FROM stamped
  UNION ALL SELECT 'week', date_trunc('week', cts), * FROM stamped
  UNION ALL SELECT 'month', date_trunc('month', cts), * FROM stamped),
counts AS (SELECT period, period_start, user_id, source, device_type, action, count(*) AS action_count
           FROM periods GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY period, period_start, user_id, source, device_type
                                            ORDER BY action_count DESC, action) AS INTEGER) AS rank
           FROM counts)
SELECT period, period_start, user_id, source, device_type, action AS top_action, action_count, rank
FROM ranked WHERE rank <= 3
