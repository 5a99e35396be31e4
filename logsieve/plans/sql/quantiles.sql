-- Exact quartiles and median of the parsed times.
WITH {typed_log},
q AS (SELECT percentile_disc(0.25) WITHIN GROUP (ORDER BY t) AS q1,
             percentile_disc(0.5) WITHIN GROUP (ORDER BY t) AS q2,
             percentile_disc(0.75) WITHIN GROUP (ORDER BY t) AS q3 FROM typed)
SELECT 0.25::DOUBLE AS probability, q1 AS value FROM q
UNION ALL SELECT 0.5::DOUBLE, q2 FROM q
UNION ALL SELECT 0.75::DOUBLE, q3 FROM q
