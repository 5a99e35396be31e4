-- Distinct users and events per day, week and month; NULL source or device type: all of them.
WITH {typed_log}, {cleaned_rows}, {timed_events},
spans AS (
  SELECT 'day' AS period, CAST(make_timestamp(t * 1000000) AS DATE) AS period_start, * FROM timed
  UNION ALL SELECT 'week', CAST(date_trunc('week', make_timestamp(t * 1000000)) AS DATE), * FROM timed
  UNION ALL SELECT 'month', CAST(date_trunc('month', make_timestamp(t * 1000000)) AS DATE), * FROM timed)
SELECT period, period_start, source, device_type, count(DISTINCT user_id) AS users, count(*) AS events
FROM spans GROUP BY period, period_start, CUBE (source, device_type)
