-- Row count and flag sum at magnitude 0 as whole numbers.
SELECT count(*) AS total, CAST(coalesce(sum(tsunami), 0) AS BIGINT) AS tsunami_flags
FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0
