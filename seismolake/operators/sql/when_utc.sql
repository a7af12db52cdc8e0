-- Occurrence time truncated toward zero to whole seconds.
SELECT time, to_timestamp(CAST((time - time % 1000) / 1000 AS DOUBLE)) AS when_utc FROM quake_events
