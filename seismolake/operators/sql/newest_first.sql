-- Detail rows ranked from the newest occurrence to the oldest, ties broken by the detail columns.
SELECT CAST(row_number() OVER (ORDER BY time DESC NULLS LAST, id ASC NULLS LAST, updated DESC NULLS LAST, mag DESC NULLS LAST, place ASC NULLS LAST, depth_km ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS INTEGER) AS rank,
       id, place, mag, depth_km, latitude, longitude, to_timestamp(CAST((time - time % 1000) / 1000 AS DOUBLE)) AS when_utc
FROM quake_events
WHERE mag IS NOT NULL AND NOT isnan(mag) AND mag >= 0.0 AND latitude IS NOT NULL AND longitude IS NOT NULL
