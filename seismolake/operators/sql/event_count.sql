-- Rows at or above magnitude 0.
SELECT count(*) AS total FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
