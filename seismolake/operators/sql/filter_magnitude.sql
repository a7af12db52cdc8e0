-- Event rows whose magnitude is a number at or above 0.
SELECT id, mag, place, time, updated, tsunami, sig, magType, type, title, url, longitude, latitude, depth_km, event_time, ingest_time FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
