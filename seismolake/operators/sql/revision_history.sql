-- One row per distinct (id, updated), numbered and closed by the id's next revision.
WITH revisions AS (
SELECT id, updated, min(ingest_time) AS first_ingest, max(time) AS time, max(mag) AS mag, max(place) AS place,
       max(tsunami) AS tsunami, max(longitude) AS longitude, max(latitude) AS latitude, max(depth_km) AS depth_km
FROM quake_events WHERE id IS NOT NULL AND updated IS NOT NULL GROUP BY id, updated)
SELECT id, updated, row_number() OVER w AS revision, lead(updated) OVER w AS valid_until, first_ingest,
       time, mag, place, tsunami, longitude, latitude, depth_km
FROM revisions WINDOW w AS (PARTITION BY id ORDER BY updated)
