-- Delays of each day's revisions, sorted; a percentile is the first delay that reaches its share.
WITH arrivals AS (
SELECT updated, min(ingest_time) AS arrived FROM quake_events
WHERE id IS NOT NULL AND updated IS NOT NULL GROUP BY id, updated),
delays AS (SELECT CAST(arrived AS DATE) AS day, epoch_us(arrived) // 1000 - updated AS delay FROM arrivals),
ranked AS (
SELECT day, delay, row_number() OVER (PARTITION BY day ORDER BY delay) AS place, count(*) OVER (PARTITION BY day) AS n
FROM delays)
SELECT day, count(*) AS n_revisions, min(delay) FILTER (2 * place >= n) AS median_ms,
       min(delay) FILTER (100 * place >= 95 * n) AS p95_ms, max(delay) AS max_ms
FROM ranked GROUP BY day
