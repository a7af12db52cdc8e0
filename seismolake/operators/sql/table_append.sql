-- The table written by the append stream holds exactly its input rows.
SELECT id, mag, place, time, updated, tsunami, sig, magType, type, title, url, longitude, latitude, depth_km, event_time, ingest_time FROM quake_events
