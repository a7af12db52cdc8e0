-- Located rows at or above magnitude 0 with the detail columns.
SELECT id, place, mag, depth_km, latitude, longitude, to_timestamp(CAST((time - time % 1000) / 1000 AS DOUBLE)) AS when_utc
FROM quake_events
WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0 AND latitude IS NOT NULL AND longitude IS NOT NULL
