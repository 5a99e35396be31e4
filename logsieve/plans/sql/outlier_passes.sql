-- Repeated Tukey outlier removal: one row per pass, until a pass removes nothing.
WITH RECURSIVE {typed_log},
passes AS (
  SELECT 1 AS pass, (SELECT list(t ORDER BY t) FROM typed WHERE t IS NOT NULL) AS kept, false AS stable
  UNION ALL
  SELECT pass + 1, rest, len(rest) = len(kept)
  FROM (SELECT pass, kept, list_filter(kept, lambda x: x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS rest
        FROM (SELECT pass, kept, kept[CAST(ceil(len(kept) / 4) AS INT)] AS q1, kept[CAST(ceil(3 * len(kept) / 4) AS INT)] AS q3
              FROM passes WHERE NOT stable))),
measured AS (
  SELECT pass, len(kept) AS rows_in, kept[CAST(ceil(len(kept) / 4) AS INT)] AS q1,
         kept[CAST(ceil(3 * len(kept) / 4) AS INT)] AS q3, kept
  FROM passes WHERE NOT stable AND kept IS NOT NULL)
SELECT CAST(pass AS INTEGER) AS pass, rows_in, q1, q3, CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS low,
       CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS high,
       len(list_filter(kept, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS removed
FROM measured
