-- Whether any located row reaches magnitude 0.
SELECT count(*) > 0 AS matches FROM quake_events
WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0 AND latitude IS NOT NULL AND longitude IS NOT NULL
