-- Visits: each user's events with at most 1800 seconds between neighbours.
WITH {typed_log}, {cleaned_rows}, {timed_events},
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap FROM timed),
numbered AS (SELECT *, sum(CASE WHEN gap <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY t) AS visit
             FROM gaps)
SELECT user_id, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (action = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
