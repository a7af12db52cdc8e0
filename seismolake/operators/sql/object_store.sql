-- The event table kept on the object store holds exactly its input rows, once each after a restart.
SELECT id, mag, place, time, updated, tsunami, sig, magType, type, title, url, longitude, latitude, depth_km, event_time, ingest_time FROM quake_events
