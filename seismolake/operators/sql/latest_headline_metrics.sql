-- Headline metrics over the latest revision of each id, at magnitude 0.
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
GROUP BY top.id, top.n_rows, top.mu)
SELECT count(*) AS total, CAST(round(CAST(CAST(max(mag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS max_mag, CAST(round(CAST(CAST(avg(mag) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_mag,
       CAST(coalesce(sum(tsunami), 0) AS BIGINT) AS tsunami_flags
FROM lr WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
