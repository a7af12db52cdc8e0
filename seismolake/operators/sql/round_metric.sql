-- Magnitudes rounded half away from zero on their shortest decimal text.
SELECT mag,
       CASE WHEN isnan(mag) THEN mag ELSE CAST(round(CAST(CAST(mag AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS mag_1,
       CASE WHEN isnan(mag) THEN mag ELSE CAST(round(CAST(CAST(mag AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS mag_2
FROM quake_events
