-- Headline metrics at every threshold from 0 to 8 in steps of 0.5.
WITH t AS (SELECT CAST(i AS DOUBLE) / 2 AS min_mag FROM range(17) r(i))
SELECT t.min_mag, count(q.mag) AS total,
       CAST(round(CAST(CAST(max(q.mag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS max_mag,
       CAST(round(CAST(CAST(avg(q.mag) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_mag,
       CAST(coalesce(sum(q.tsunami), 0) AS BIGINT) AS tsunami_flags
FROM t LEFT JOIN quake_events q
  ON q.mag IS NOT NULL AND NOT isnan(q.mag) AND q.mag >= t.min_mag
GROUP BY t.min_mag
