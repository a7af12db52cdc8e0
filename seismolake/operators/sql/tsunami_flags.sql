-- Tsunami flags among rows at or above magnitude 0.
SELECT CAST(coalesce(sum(tsunami), 0) AS BIGINT) AS tsunami_flags FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
