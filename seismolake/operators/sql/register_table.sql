-- Every row of the registered event table, unchanged.
SELECT id, mag, place, time, updated, tsunami, sig, magType, type, title, url, longitude, latitude, depth_km, event_time, ingest_time FROM quake_events
