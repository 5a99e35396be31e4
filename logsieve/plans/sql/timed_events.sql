-- Cleaned rows whose own time parses, and the visits they form: a pause of
-- more than 1800 seconds ends a user's visit.
timed AS (
  SELECT user_id, t, action, source,
         CASE WHEN device_type = 'désktop' THEN 'desktop' ELSE device_type END AS device_type
  FROM complete, fences
  WHERE t BETWEEN low AND high),
week_of AS (SELECT *, CAST(date_trunc('week', make_timestamp(t * 1000000)) AS DATE) AS week FROM timed)
