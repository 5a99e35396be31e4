-- The statistics of one exact cleaning run.
WITH {typed_log}, {cleaned_rows}
SELECT n, m AS median, CASE WHEN m IS NULL THEN 0 ELSE k END AS k, q1, q3,
       CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high
FROM mid, fences
