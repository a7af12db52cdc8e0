-- Rows of the event table as read through its catalog name.
SELECT count(*) AS n_rows FROM quake_events
