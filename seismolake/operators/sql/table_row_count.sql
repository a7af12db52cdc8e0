-- Every row of the event table.
SELECT count(*) AS n_rows FROM quake_events
