-- The hundred users with the most cleaned events and their share.
WITH {typed_log}, {cleaned_rows},
per_user AS (SELECT user_id, count(*) AS events FROM clean GROUP BY user_id),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank,
                  events / sum(events) OVER () AS share FROM per_user)
SELECT user_id, events, rank, share FROM ranked WHERE rank <= 100
