-- Event rows with both coordinates.
SELECT id, mag, place, time, updated, tsunami, sig, magType, type, title, url, longitude, latitude, depth_km, event_time, ingest_time FROM quake_events WHERE latitude IS NOT NULL AND longitude IS NOT NULL
