-- Per user: rows, distinct rows over the five log fields across deliveries, and repeats.
SELECT user_id, count(*) AS rows,
       count(DISTINCT (timestamp, action, source, device_type)) AS distinct_rows,
       count(*) - count(DISTINCT (timestamp, action, source, device_type)) AS repeated
FROM interaction_log WHERE user_id IS NOT NULL GROUP BY user_id
