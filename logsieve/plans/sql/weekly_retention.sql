-- Users by the week they were first seen in, and how many are active in each later week.
WITH {typed_log}, {cleaned_rows}, {timed_events},
first_seen AS (SELECT user_id, min(week) AS cohort_week FROM week_of GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM first_seen GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_users, CAST(unnest(range(0, (SELECT max(week) FROM week_of) - cohort_week + 1, 7)) AS BIGINT) AS later
         FROM sizes),
active AS (SELECT cohort_week, week - cohort_week AS later, count(DISTINCT user_id) AS users
           FROM week_of JOIN first_seen USING (user_id) GROUP BY ALL)
SELECT cohort_week, CAST(later / 7 AS INTEGER) AS weeks_later, cohort_users, coalesce(users, 0) AS active_users,
       coalesce(users, 0) / CAST(cohort_users AS DOUBLE) AS share
FROM grid LEFT JOIN active USING (cohort_week, later)
