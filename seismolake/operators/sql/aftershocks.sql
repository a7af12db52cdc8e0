-- Every pair of events compared: the strongest one above magnitude 5 within 30 days before and 100 km.
WITH r AS (SELECT * FROM quake_events WHERE id IS NOT NULL),
top AS (SELECT id, count(*) AS n_rows, max(updated) AS mu FROM r GROUP BY id),
lu AS (SELECT r.* FROM r JOIN top USING (id) WHERE r.updated IS NOT DISTINCT FROM top.mu),
ti AS (SELECT id, max(ingest_time) AS mi FROM lu GROUP BY id),
latest AS (SELECT lu.* FROM lu JOIN ti USING (id) WHERE lu.ingest_time = ti.mi),
lr AS (
SELECT top.id, top.n_rows, top.mu AS updated, max(latest.time) AS time, max(latest.mag) AS mag,
       max(latest.place) AS place, max(latest.tsunami) AS tsunami, max(latest.longitude) AS longitude,
       max(latest.latitude) AS latitude, max(latest.depth_km) AS depth_km
FROM latest JOIN top USING (id)
GROUP BY top.id, top.n_rows, top.mu),
placed AS (
SELECT id, time, mag, latitude, longitude FROM lr
WHERE time IS NOT NULL AND mag IS NOT NULL AND NOT isnan(mag) AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)),
pairs AS (
SELECT b.id, a.id AS main_id, a.mag AS main_mag, a.time AS main_time, 6371.0 * acos(least(1.0, greatest(-1.0,
       sin(radians(a.latitude)) * sin(radians(b.latitude)) + cos(radians(a.latitude)) * cos(radians(b.latitude))
       * cos(radians(a.longitude - b.longitude))))) AS distance_km
FROM placed a JOIN placed b
  ON a.mag >= 5.0 AND a.mag > b.mag AND b.time > a.time AND b.time - a.time <= 30 * 86400000::BIGINT),
best AS (
SELECT *, row_number() OVER (PARTITION BY id ORDER BY main_mag DESC, main_time, main_id) AS place
FROM pairs WHERE distance_km <= 100)
SELECT placed.id, placed.time, placed.mag, best.main_id, best.distance_km, placed.time - best.main_time AS lag_ms
FROM placed LEFT JOIN best ON placed.id = best.id AND best.place = 1
