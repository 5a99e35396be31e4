-- interaction_log with ts: the event time parsed leniently (UTC unless an
-- offset is given; malformed, impossible or hour-24 times are NULL) as a
-- UTC timestamp, and t: the same as whole epoch seconds truncated toward zero.
parsed AS (
  SELECT l.*,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?([+-]\d{2}:\d{2})?)?')
                   AND NOT regexp_matches(s, '[ T]24:')
              THEN TRY_CAST(CASE WHEN regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2}') THEN s || ' 00:00:00+00:00'
                                 WHEN regexp_matches(s, '[+-]\d{2}:\d{2}$') THEN s
                                 ELSE s || '+00:00' END AS TIMESTAMPTZ)
         END AS tz
  FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS s FROM interaction_log) l),
typed AS (
  SELECT * EXCLUDE (tz, s), timezone('UTC', tz) AS ts,
         CAST(trunc(epoch_us(tz) / 1000000.0) AS BIGINT) AS t
  FROM parsed)
