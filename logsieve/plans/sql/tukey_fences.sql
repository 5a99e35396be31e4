-- Quartiles, interquartile range and fences of the parsed times.
WITH {typed_log},
q AS (SELECT percentile_disc(0.25) WITHIN GROUP (ORDER BY t)::DOUBLE AS q1,
             percentile_disc(0.75) WITHIN GROUP (ORDER BY t)::DOUBLE AS q3 FROM typed)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q
