-- How often each action is followed by each other one within a visit (NULL: the visit ends).
WITH {typed_log}, {cleaned_rows}, {timed_events},
once AS (SELECT DISTINCT * FROM timed),
paired AS (SELECT action, t, lead(action) OVER w AS following, lead(t) OVER w AS following_t
           FROM once WINDOW w AS (PARTITION BY user_id ORDER BY t, action)),
steps AS (SELECT action, CASE WHEN following_t - t <= 1800 THEN following END AS next_action FROM paired)
SELECT action, next_action, count(*) AS transitions,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY action) AS DOUBLE) AS share
FROM steps GROUP BY action, next_action
