-- Per id: rows, distinct non-null revision times, and rows repeated beyond their first copy.
WITH r AS (SELECT * FROM quake_events WHERE id IS NOT NULL),
d AS (SELECT id, count(*) AS n_distinct FROM (
        SELECT DISTINCT id, mag, place, time, updated, tsunami, sig, magType, type, title, url,
               longitude, latitude, depth_km, event_time FROM r) GROUP BY id)
SELECT r.id, count(*) AS n_rows, count(DISTINCT r.updated) AS n_versions,
       count(*) - max(d.n_distinct) AS n_resent
FROM r JOIN d USING (id) GROUP BY r.id
