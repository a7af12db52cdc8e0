-- Largest magnitude at or above 0, one decimal, half away from zero.
SELECT CAST(round(CAST(CAST(max(mag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS max_mag FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
