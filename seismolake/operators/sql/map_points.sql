-- Coordinates of every detail row at magnitude 0.
SELECT latitude AS lat, longitude AS lon FROM quake_events
WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0 AND latitude IS NOT NULL AND longitude IS NOT NULL
