-- The cleaned rows with exact statistics: median imputation over all
-- parsed times, complete rows only, inclusive Tukey fences over the
-- imputed times of complete rows, and the 'désktop' device fix.
mid AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY t) AS m, count(t) AS n FROM typed),
complete AS (
  SELECT typed.*, coalesce(t, m) AS ct FROM typed, mid
  WHERE user_id IS NOT NULL AND action IS NOT NULL AND source IS NOT NULL
    AND device_type IS NOT NULL AND coalesce(t, m) IS NOT NULL),
quart AS (
  SELECT percentile_disc(0.25) WITHIN GROUP (ORDER BY ct) AS q1,
         percentile_disc(0.75) WITHIN GROUP (ORDER BY ct) AS q3, count(*) AS k FROM complete),
fences AS (SELECT q1, q3, k, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quart),
clean AS (
  SELECT user_id, action, source, ct,
         CASE WHEN device_type = 'désktop' THEN 'desktop' ELSE device_type END AS device_type
  FROM complete, fences
  WHERE ct BETWEEN low AND high)
