-- Mean magnitude at or above 0, two decimals, half away from zero.
SELECT CAST(round(CAST(CAST(avg(mag) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_mag FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
