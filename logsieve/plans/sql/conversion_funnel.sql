-- Users who view, then add to the cart, then purchase, per source and device type.
WITH {typed_log}, {cleaned_rows}, {timed_events},
v AS (SELECT user_id, source, device_type, min(t) FILTER (action = 'view') AS v FROM timed GROUP BY ALL),
a AS (SELECT user_id, source, device_type, v, min(t) FILTER (action = 'add_to_cart' AND t >= v) AS a
      FROM timed JOIN v USING (user_id, source, device_type) GROUP BY ALL),
p AS (SELECT user_id, source, device_type, v, a, min(t) FILTER (action = 'purchase' AND t >= a) AS p
      FROM timed JOIN a USING (user_id, source, device_type) GROUP BY ALL)
SELECT source, device_type, count(v) AS viewed, count(a) AS added, count(p) AS purchased,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY p - v) AS median_seconds
FROM p GROUP BY source, device_type
