-- One row per landed snapshot with its whole text.
SELECT poll_id, body FROM feed_snapshots
