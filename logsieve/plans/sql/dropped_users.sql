-- Users of the raw log with no cleaned row, and why their rows went.
WITH {typed_log}, {cleaned_rows},
flags AS (
  SELECT user_id,
         action IS NULL OR source IS NULL OR device_type IS NULL AS incomplete,
         coalesce(coalesce(t, m) BETWEEN low AND high, false) AS inside
  FROM typed, mid, fences WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS raw_rows,
       count(*) FILTER (WHERE incomplete) AS incomplete_rows,
       count(*) FILTER (WHERE NOT incomplete AND NOT inside) AS outlier_rows
FROM flags GROUP BY user_id
HAVING count(*) FILTER (WHERE NOT incomplete AND inside) = 0
