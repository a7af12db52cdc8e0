-- The four headline numbers at magnitude 0.
SELECT count(*) AS total, CAST(round(CAST(CAST(max(mag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS max_mag, CAST(round(CAST(CAST(avg(mag) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_mag,
       CAST(coalesce(sum(tsunami), 0) AS BIGINT) AS tsunami_flags
FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
